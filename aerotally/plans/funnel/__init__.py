"""Search-to-purchase funnel analyses."""
