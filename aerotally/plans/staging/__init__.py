"""Staging datasets used by downstream metrics and analyses."""
