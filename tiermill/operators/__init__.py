"""Dataset-agnostic DataFrame operators.

Inputs may be heavily skewed by hot keys or duplicate rows. No operator here sends such a group
through a single task, and none drops or samples rows to avoid skew.
"""
