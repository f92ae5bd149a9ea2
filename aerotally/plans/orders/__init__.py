"""Analyses of orders, buyers and fares behind the dashboard's totals."""
