"""The fifteen dashboard metrics and the jobs that publish them."""
