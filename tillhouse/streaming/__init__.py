"""Live tables updated from the change feeds with Structured Streaming."""
