"""Incremental loads that merge change feeds into stored tables instead of rebuilding them."""
