"""Track which version of each order has been applied to a target table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from aerotally.operators.joins import skew_join_aggregate
from aerotally.sinks.folder import OutputFolder, materialize
from aerotally.sinks.keyed_table import KeyedTable


def apply_new_versions(
    folder: OutputFolder,
    table_name: str,
    latest_df: DataFrame,
    version_col: str,
    apply_fn: Callable[[DataFrame], None],
) -> None:
    """Call ``apply_fn`` with the rows of ``latest_df`` whose version is not yet in the table.

    ``latest_df`` must have one version per ``order_id``. Versions can arrive late, so they are
    compared per order rather than against a high-water mark. They are recorded only after
    ``apply_fn`` returns, so it must be idempotent. If there are no new versions, nothing is
    written to ``folder``.
    """
    join_keys = ["order_id", version_col]
    path = folder.path_of(f"applied/{table_name}")
    ledger = KeyedTable(
        folder.spark, path, latest_df.select(*join_keys).schema, keys=["order_id"]
    )
    # Materialize to get size statistics, so downstream joins can broadcast a small result.
    pending = materialize(
        skew_join_aggregate(latest_df, ledger.read(), join_keys, "anti")
    )
    if not pending.isEmpty():
        apply_fn(pending)
        ledger.replace(pending.select(*join_keys).distinct())
