"""Dense 1-based numbering and running totals over a whole table.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned and sorted instead, materialised as
a reliable checkpoint so that partition contents and order are fixed, and
each row's position is its partition's offset (a running sum over the
per-partition counts, one row per partition) plus its position within the
partition. The only data that meets in one place is the list of partition
counts, whose size is the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terroir.operators.materialize import materialize

_PART = "_part"
_MID = "_mid"
_POS = "_pos"
# monotonically_increasing_id puts the partition index above bit 33.
_ROW_MASK = (1 << 33) - 1


def asc(c: str | Column) -> Column:
    """Ascending, nulls first; strings compare as binary UTF-8."""
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def desc(c: str | Column) -> Column:
    """Descending, nulls last."""
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def short_range_keys(df: DataFrame, columns: Sequence[str], chars: int) -> list[Column]:
    """Keys for ``range_by`` that follow the order of ``columns`` with little text.

    Texts are cut after ``chars`` characters. A column joins the key only in
    rows where every text before it fits, so many rows with one null or short
    text are still split by the columns after it.
    """
    keys, whole = [], F.lit(True)
    for name in columns:
        value = F.col(name)
        if isinstance(df.schema[name].dataType, StringType):
            longer = F.coalesce(F.char_length(value) > chars, F.lit(False))
            # A text that ends at the cut sorts before those that go on.
            keys += [asc(F.when(whole, F.substring(value, 1, chars))), asc(whole & longer)]
            whole = whole & ~longer
        else:
            keys.append(asc(F.when(whole, value)))
    return keys


def _ordering(order: Sequence[str | Column]) -> list[Column]:
    return [asc(c) if isinstance(c, str) else c for c in order]


def _sorted_and_tagged(
    df: DataFrame, order: Sequence[str | Column], range_by: Sequence[Column] | None = None
) -> DataFrame:
    ordering = _ordering(order)
    if range_by:
        ranged = df.repartitionByRange(*range_by).sortWithinPartitions(*ordering)
    else:
        ranged = df.orderBy(*ordering)
    fixed = materialize(ranged)
    return fixed.withColumn(_PART, F.spark_partition_id()).withColumn(
        _MID, F.monotonically_increasing_id()
    ).withColumn(_POS, F.col(_MID).bitwiseAND(F.lit(_ROW_MASK)))


def dense_number(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "id",
    start: int = 1,
    range_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Append ``id_col``: ``start``, ``start + 1``, ... in the given total order.

    ``order`` items are column names (ascending, nulls first) or sort
    expressions such as ``desc("x")``. The order must be total for the ids to
    be reproducible; add tie-breaking columns where it is not.

    ``range_by`` gives short sort expressions to split the rows into ranges
    by, instead of the whole order. Range partitioning samples its keys on the
    driver, so long text in the order (review descriptions) should be cut
    down here. The ranges must never contradict the order; the keys of
    :func:`short_range_keys` don't.
    """
    tagged = _sorted_and_tagged(df, order, range_by)
    if tagged.rdd.getNumPartitions() <= 1:
        # One sorted partition: the position in it is the id.
        return tagged.withColumn(id_col, (F.col(_POS) + F.lit(start)).cast("bigint")).drop(_PART, _MID, _POS)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = tagged.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (F.col("_offset") + F.col(_POS) + F.lit(start)).cast("bigint")
    )
    return out.drop(_PART, _MID, _POS, "_offset")


def running_totals(
    df: DataFrame, order: Sequence[str | Column], sums: Sequence[str], prefix: str = "cum_"
) -> DataFrame:
    """Append ``prefix + c`` = sum of ``c`` over all rows up to and including
    this one in the given total order, for each ``c`` in ``sums``."""
    tagged = _sorted_and_tagged(df, order)
    totals = tagged.groupBy(_PART).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        *[
            F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
            for c in sums
        ],
    )
    within = (
        Window.partitionBy(_PART)
        .orderBy(_POS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = tagged
    for c in sums:
        out = out.withColumn(f"_w_{c}", F.sum(c).over(within))
    out = out.join(F.broadcast(offsets), _PART)
    for c in sums:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.col(f"_w_{c}"))
    return out.drop(
        _PART, _MID, _POS, *[f"_w_{c}" for c in sums], *[f"_o_{c}" for c in sums]
    )
