"""Apply per-document functions over size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from aerotally.session import prepare_session, set_defaults

# Spark's default batch sizes assume narrow rows, but each row here is a whole document.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def configure_text_processing(spark: SparkSession) -> None:
    """Limit batch sizes and enable skew join handling without overriding user settings."""
    prepare_session(spark)
    set_defaults(spark, TEXT_SETTINGS)


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a UDF that maps Arrow arrays to an Arrow array, called once per batch.

    It is marked nondeterministic so the optimizer does not duplicate it into a filter on its result.
    """
    configure_text_processing(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply, return_type).asNondeterministic()


def value_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function as a ``batch_udf``. The function returns structs as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return batch_udf(
        lambda *columns: pa.array(_map_rows(func, columns), arrow_type), return_type
    )


def flat_map(
    df: DataFrame,
    func: Callable[..., Sequence[Sequence]],
    input_cols: Sequence[str],
    return_schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Map each row to zero or more rows, with ``passthrough_cols`` before the new columns.

    ``func`` takes a row's ``input_cols`` values and returns equal-length lists or NumPy arrays, one
    for each column of ``return_schema``.
    """
    configure_text_processing(df.sparkSession)
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(return_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield flat_map_batch(
                batch, func, input_cols, passthrough_cols, arrow_schema
            )

    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        apply, schema
    )


def flat_map_batch(
    batch: pa.RecordBatch,
    func: Callable[..., Sequence[Sequence]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Apply the ``flat_map`` transformation to a single Arrow batch."""
    results = _map_rows(func, [batch[name] for name in input_cols])
    list_arrays = [
        pa.array([result[index] for result in results], pa.list_(arrow_type))
        for index, arrow_type in enumerate(schema.types[len(passthrough_cols) :])
    ]
    parent_indices = np.repeat(np.arange(len(results)), np.diff(list_arrays[0].offsets))
    passthrough = [batch[name].take(parent_indices) for name in passthrough_cols]
    return pa.record_batch(
        [*passthrough, *[values.flatten() for values in list_arrays]], schema=schema
    )


def _map_rows(func: Callable, columns: Sequence[pa.Array]) -> list:
    return list(map(func, *map(_to_python_list, columns)))


def _to_python_list(values: pa.Array) -> list:
    """Convert like ``to_pylist``, but column by column, which is much faster for nested values."""
    arrow_type = values.type
    if pa.types.is_list(arrow_type):
        elements = iter(_to_python_list(values.flatten()))
        sizes = _to_python_list(values.value_lengths())
        return [
            None if size is None else list(islice(elements, size)) for size in sizes
        ]
    if pa.types.is_struct(arrow_type) and not values.null_count:
        names = arrow_type.names
        return [
            dict(zip(names, row))
            for row in zip(*map(_to_python_list, values.flatten()))
        ]
    if (
        pa.types.is_integer(arrow_type) or pa.types.is_boolean(arrow_type)
    ) and not values.null_count:
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()
