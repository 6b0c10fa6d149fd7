"""Data quality checks that report issues without raising exceptions."""
