"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*column_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))
