"""Structured Streaming jobs that keep reports current while deliveries arrive."""
