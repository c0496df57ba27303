"""Tokenization and word count jobs for a text corpus."""
