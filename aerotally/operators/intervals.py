"""Binned self-join that finds overlapping intervals per key without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.dates import MICROSECOND, micros_between, time_bucket
from aerotally.operators.joins import skew_join_aggregate


def overlapping_intervals(
    df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the row pairs with the same ``key`` where ``later`` starts during ``earlier``.

    Intervals are half-open, [start, end), and must not be empty. Self-pairs are included, and
    rows with the same start are paired in both orders.

    Time is binned on grids whose cell widths are powers of four. Each interval is indexed on the
    finest grid with cells at least its length, so it spans at most two cells. Each start probes
    a single cell of each grid that its key uses. Rows are therefore compared only if they are
    close in time, and an interval of decades produces no more rows than one of hours.
    """
    duration_micros = micros_between(F.col(start_col), F.col(end_col))
    with_grid = df.withColumn(
        "_grid", (F.ceil(F.log2(duration_micros) / 2) * 2).cast("int")
    )
    row_struct = F.struct(*[name for name in df.columns if name != key])

    intervals = with_grid.select(
        key,
        "_grid",
        F.explode(F.sequence(_grid_cell(start_col), _grid_cell(end_col))).alias(
            "_cell"
        ),
        row_struct.alias("earlier"),
    )
    # Timestamps are 64-bit, so there are at most 32 grids.
    grids = with_grid.groupBy(key).agg(F.collect_set("_grid").alias("_grids"))
    probes = (
        skew_join_aggregate(df, grids, key)
        .withColumn("_grid", F.explode("_grids"))
        .select(
            key,
            "_grid",
            _grid_cell(start_col).alias("_cell"),
            row_struct.alias("later"),
        )
    )
    later_start = F.col("later")[start_col]
    return (
        intervals.join(probes, [key, "_grid", "_cell"])
        .filter(
            (F.col("earlier")[start_col] <= later_start)
            & (later_start < F.col("earlier")[end_col])
        )
        .select(key, "earlier", "later")
    )


def _grid_cell(time_col: str) -> Column:
    """Return the cell index of ``time_col`` on a grid of ``2 ** _grid`` microsecond cells."""
    return F.call_function(
        "shiftright", time_bucket(F.col(time_col), MICROSECOND), F.col("_grid")
    )
