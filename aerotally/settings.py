"""Defaults shared by the jobs. Each can be overridden by a job's keyword argument."""

from datetime import date

# Jobs use an explicit reporting date instead of the system clock so that runs are reproducible.
AS_OF = date(2024, 8, 31)

# Length of the lookback window, in months before ``as_of``.
LOOKBACK_MONTHS = 6

# Number of entries in each dashboard ranking.
TOP_N = 15
