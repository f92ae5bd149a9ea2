"""Analyses of search demand."""
