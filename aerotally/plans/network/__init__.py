"""Graph analyses of airports, and of devices and their accounts."""
