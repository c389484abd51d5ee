"""Batch jobs that maintain tables. Their `run_` entry points write to `output`, defaulting to a scratch folder."""
