"""Resolve logical table names to user-configured names in the session catalog."""

from collections.abc import Mapping
from dataclasses import dataclass

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class CatalogNames:
    """Table name mapping with a default ``database`` and per-table overrides in ``renamed``."""

    database: str
    renamed: Mapping[str, str]

    @classmethod
    def parse(cls, location: str) -> "CatalogNames":
        """Parse ``catalog:<database>``, followed by any number of ``,<table>=<name>``."""
        database, *pairs = map(
            str.strip, location.removeprefix(CATALOG_PREFIX).split(",")
        )
        renamed = [pair.split("=") for pair in pairs]
        if (
            not database
            or "=" in database
            or not all(len(r) == 2 and all(r) for r in renamed)
        ):
            raise ValueError(
                f"Expected catalog:<database>[,<table>=<name>...], got {location}."
            )
        return cls(database, dict(renamed))

    def name_of(self, table: str) -> str:
        """Return the qualified name of ``table``. An override may specify another database."""
        name = self.renamed.get(table, table)
        return name if "." in name else f"{self.database}.{name}"
