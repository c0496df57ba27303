"""Cluster health checks and data skew diagnostics."""
