"""Readers for the input tables and writers for job outputs."""
