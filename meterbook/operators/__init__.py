"""Billing rules implemented as DataFrame transformations."""
