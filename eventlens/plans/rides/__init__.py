"""Taxi rides and fares: ride state, alerts, fares and city-grid analytics."""
