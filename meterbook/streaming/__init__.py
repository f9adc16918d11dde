"""Structured Streaming jobs for metering, payment handling and monitoring."""
