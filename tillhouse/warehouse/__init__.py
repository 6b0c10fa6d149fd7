"""The star schema: cleaned dimensions, the order and item fact tables, and their storage layout."""
