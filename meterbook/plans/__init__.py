"""Batch jobs that read the input tables, apply operators and commit their outputs to a store."""
