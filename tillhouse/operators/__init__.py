"""Skew-tolerant DataFrame operations that stay distributed when one key holds most of the rows."""
