"""Columns made in Python from another column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


#: Rows whose values are Python objects at one time.
ROWS = 1000


def with_column(
    docs: DataFrame, source: str, name: str, kind: T.DataType, of_value: Callable[[], Callable], arrow: pa.DataType
) -> DataFrame:
    """``docs`` with a column made from another, batch by batch; ``of_value`` builds the function in the worker."""
    docs = docs.drop(name)
    at = docs.columns.index(source)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = of_value()
        for batch in (whole.slice(k, ROWS) for whole in batches for k in range(0, whole.num_rows, ROWS)):
            values = pa.array([function(x) for x in batch.column(at).to_pylist()], arrow)
            yield pa.record_batch([*batch.columns, values], names=[*batch.schema.names, name])

    return docs.mapInArrow(added, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))
