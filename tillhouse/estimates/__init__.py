"""Approximate reports that trade a bounded error for a much smaller shuffle."""
