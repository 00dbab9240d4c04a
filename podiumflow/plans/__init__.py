"""Batch jobs that build, maintain and audit the data lake layers and compute features from them."""
