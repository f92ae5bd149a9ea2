"""Bin numeric values into labelled bands."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Contiguous ranges that cover all numeric values.

    ``below`` maps each label to its exclusive upper bound, in ascending order, and ``rest`` labels
    values at or above the last bound.
    """

    below: Mapping[str, float]
    rest: str

    def __post_init__(self) -> None:
        edges = list(self.below.values())
        if edges != sorted(set(edges)):
            raise ValueError(f"Band edges must ascend strictly, got {edges}.")

    @property
    def labels(self) -> list[str]:
        """All labels, from the lowest band to the highest."""
        return [*self.below, self.rest]

    def label(self, value: Column) -> Column:
        """Return the label of the band containing ``value``, or null if ``value`` is null."""
        label = F.when(value.isNull(), None)
        for name, upper_bound in self.below.items():
            label = label.when(value < upper_bound, name)
        return label.otherwise(self.rest)
