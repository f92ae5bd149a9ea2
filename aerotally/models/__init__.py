"""Models trained on orders and searches, and their scoring jobs."""
