"""Idempotent sinks: retrying a micro-batch does not produce duplicate rows."""
