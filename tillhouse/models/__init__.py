"""Predictive models trained on warehouse data and evaluated on held-out data."""
