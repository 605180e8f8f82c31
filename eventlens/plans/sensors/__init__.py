"""Sensor reading jobs: running aggregates, windows, two-channel joins and side outputs."""
