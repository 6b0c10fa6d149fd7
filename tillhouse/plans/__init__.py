"""Multi-step pipelines: warehouse refresh, report publishing and end-to-end CSV processing."""
