"""A persisted table that grows by segments, with a log of applied days.

Layout under ``root``::

    segments/<name>/    rows added by one run (Parquet)
    log/                one entry per commit: the segment it added, the
                        segments it replaced and the days it applied

A run writes only what it adds. The rows of a key may then lie in several
segments; ``fold`` brings them together, when reading and when small segments
are merged. Segments are merged once they are not much smaller than those
after them, so a table of n rows keeps about log(n) segments and each row is
written again about log(n) times in all, however many runs there are.

A segment counts only once the log names it, and a log entry is a single
file. A run stopped earlier leaves an unnamed folder behind and nothing else;
the next run applies the same days again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("replaced", T.ArrayType(T.StringType())),
        T.StructField("days", T.ArrayType(T.IntegerType())),
    ]
)

# A segment joins the ones after it unless it has more than this many times their rows.
MERGE_RATIO = 2


class SegmentedTable:
    """Rows of ``schema`` under ``root``. ``fold`` reduces rows of several
    segments to one per key and must not depend on their order or grouping;
    without it, segments never share a key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fold = fold or (lambda rows: rows)

    def _log(self) -> list[Row]:
        """Every commit in order; one short row per run, so it fits the driver."""
        try:
            entries = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").collect()
        except AnalysisException:
            return []
        return sorted(entries, key=lambda e: e.version)

    def segments(self) -> list[Row]:
        """Log entries of the segments that make up the table, oldest first."""
        log = self._log()
        replaced = {name for entry in log for name in entry.replaced}
        return [e for e in log if e.segment is not None and e.segment not in replaced]

    def version(self) -> int:
        """Number of the last commit; 0 before the first."""
        return max((e.version for e in self._log()), default=0)

    def applied_days(self) -> set[int]:
        """Days folded into the table, counted from 1970-01-01."""
        return {day for entry in self._log() for day in entry.days}

    def _rows(self, segments: list[Row]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/segments/{s.segment}" for s in segments]
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return self.fold(rows) if len(segments) > 1 else rows

    def read(self) -> DataFrame:
        return self._rows(self.segments())

    def _write(self, rows: DataFrame, replaced: list[str], days: Iterable[int]) -> None:
        name = uuid.uuid4().hex
        path = f"{self.root}/segments/{name}"
        rows.select(*self.schema.fieldNames()).write.parquet(path)
        n_rows = self.spark.read.schema(self.schema).parquet(path).count()
        entry = (self.version() + 1, name if n_rows else None, n_rows, replaced, sorted(days))
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def commit(self, rows: DataFrame, days: Iterable[int]) -> None:
        """Add ``rows``, at most one per key, as the outcome of ``days``."""
        self._write(rows, [], days)
        self._merge_small()

    def _merge_small(self) -> None:
        live = self.segments()
        start, total = len(live), 0
        while start > 0 and (start == len(live) or live[start - 1].n_rows <= MERGE_RATIO * total):
            start -= 1
            total += live[start].n_rows
        small = live[start:]
        if len(small) > 1:
            self._write(self._rows(small), [s.segment for s in small], [])
