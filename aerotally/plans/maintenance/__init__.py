"""Jobs that load feeds and keep stored tables up to date."""
