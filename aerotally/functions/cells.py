"""Strict parsing of string columns into typed values.

A cast alone is too lenient: it accepts ``1e3`` as a price and a bare date as a timestamp. A value
must match its type's pattern before it is cast, and malformed values never fail a job.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotally.functions.dates import DAY_PATTERN

# Strings treated as null after trimming.
NULL_MARKERS = ("", "NULL")


@dataclass(frozen=True)
class CellType:
    """A Spark data type and the regex that its raw string values must match."""

    data_type: str
    pattern: str

    def parse(self, raw_value: Column) -> Column:
        """Cast to the target type, returning null for missing or malformed values."""
        trimmed = F.trim(raw_value)
        return F.when(
            trimmed.rlike(rf"\A{self.pattern}\z"), trimmed.try_cast(self.data_type)
        )

    def is_malformed(self, raw_value: Column) -> Column:
        """Return whether the value is present but cannot be parsed as this type. Never null."""
        return (
            raw_value.isNotNull()
            & ~F.trim(raw_value).isin(*NULL_MARKERS)
            & self.parse(raw_value).isNull()
        )


UNSIGNED_INT = CellType("int", r"[0-9]{1,9}")
TIMESTAMP = CellType("timestamp_ntz", DAY_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}")
AMOUNT = CellType("decimal(18,2)", r"-?[0-9]{1,16}(\.[0-9]{1,2})?")
