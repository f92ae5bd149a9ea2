"""Passenger-level trip analyses."""
