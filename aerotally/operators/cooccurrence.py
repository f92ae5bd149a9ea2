"""Pairwise item co-occurrence across baskets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tile sizes: baskets per dense basket-by-item matrix, and items per multiplication.
# The matrix takes 32 kB per distinct item in each task, so the vocabulary must be small.
BASKETS_PER_TILE = 4096
ITEMS_PER_TILE = 512

# Each task accumulates its tile products and flushes them to Spark early above this many cells.
CELLS_HELD = 1_000_000


def build_baskets(rows: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Collect each owner's distinct ``items``. The caller must keep the item vocabulary small."""
    distinct_pairs = rows.select(owner_col, item_col).distinct()
    return distinct_pairs.groupBy(owner_col).agg(
        F.collect_list(item_col).alias("items")
    )


def cooccurrence(baskets: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return the total ``weight`` of the baskets containing each (``item``, ``other``) pair.

    ``weight`` defaults to 1 per basket. Self-pairs are included.

    This is the Gram matrix of the basket-by-item matrix. Each task multiplies its own baskets
    and Spark sums the partial products, so a pair emits one row per task rather than per
    basket. The result still has a row for every pair of items that share a basket.
    """
    weight = F.lit(1) if weight is None else weight
    partial_products = baskets.select(
        "items", weight.cast("double").alias("weight")
    ).mapInArrow(
        _make_partition_multiplier(BASKETS_PER_TILE, ITEMS_PER_TILE, CELLS_HELD),
        "item string, other string, weight double",
    )
    return partial_products.groupBy("item", "other").agg(
        F.sum("weight").alias("weight")
    )


def _make_partition_multiplier(
    baskets_per_tile: int, items_per_tile: int, max_buffered_cells: int
):
    """Build the ``mapInArrow`` closure. It is pickled by value, so executors need not import it."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for basket_offset in range(0, batch.num_rows, baskets_per_tile):
                for product in multiply_tile(
                    batch.slice(basket_offset, baskets_per_tile)
                ):
                    buffer = [sum_products(*buffer, product)]
                    if buffer[0].num_rows > max_buffered_cells:
                        yield from buffer.pop().to_batches()
        for product in buffer:
            yield from product.to_batches()

    def multiply_tile(tile: pa.RecordBatch) -> Iterator[pa.Table]:
        items = tile["items"].flatten().dictionary_encode()
        vocab = items.dictionary
        basket_indices = np.repeat(
            np.arange(tile.num_rows), tile["items"].value_lengths()
        )
        incidence = np.zeros((tile.num_rows, len(vocab)))
        incidence[basket_indices, items.indices.to_numpy()] = 1.0
        weights = tile["weight"].to_numpy()
        for offset in range(0, len(vocab), items_per_tile):
            product = (
                incidence[:, offset : offset + items_per_tile].T * weights
            ) @ incidence
            rows, cols = np.nonzero(product)
            yield pa.table(
                [
                    vocab.take(offset + rows),
                    vocab.take(cols),
                    pa.array(product[rows, cols]),
                ],
                names=["item", "other", "weight"],
            )

    def sum_products(*products: pa.Table) -> pa.Table:
        pairs = pa.concat_tables(products).group_by(
            ["item", "other"], use_threads=False
        )
        return pairs.aggregate([("weight", "sum")]).rename_columns(
            {"weight_sum": "weight"}
        )

    return multiply_partition
