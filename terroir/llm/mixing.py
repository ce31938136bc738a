"""Mixing sources to target weights by copying and leaving out documents.

Every source has a weight, and so a target size; a document's expected number
of copies is its source's target over its size. Whole copies are certain. The
fractions are rounded by the pivotal method: two documents meet, and size
moves from one to the other, in a random direction that keeps both
expectations, until one of them is at 0 or 1. The sum of a source hardly moves
while its fractions disappear. Blocks of documents do this side by side and
leave one fraction each, and those meet again in ever fewer blocks. Random
numbers depend only on the source, the block and the seed, so runs agree.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm.quality import words_of
from terroir.operators.materialize import materialize, materialize_table
from terroir.operators.numbering import dense_number, running_totals

#: A document gives at most so many copies.
MOST_COPIES = 3
#: Documents, or fractions left by blocks, that one task rounds together.
BLOCK = 20_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source`` and ``size``.

    Sources by code point, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the
    total size by weight, but none gets more than ``MOST_COPIES`` times its
    size; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = dense_number(sources, [F.col("source").asc_nulls_last()], "place", start=0)
    limit = F.col("source_size") * MOST_COPIES
    weighed = numbered.select(
        "source", "source_size", (F.col("place") % 3 + 1).alias("weight"), limit.alias("limit"), "place"
    )
    # From the source that is full first on, the level is what is left for each unit of weight.
    order = [(F.col("limit") / F.col("weight")).asc(), F.col("place").asc()]
    filled = materialize(running_totals(weighed, order, ["source_size", "limit", "weight"]))
    total = filled.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    left = F.lit(total["size"]) - F.col("cum_limit") + F.col("limit")
    level = left / (F.lit(total["weight"]) - F.col("cum_weight") + F.col("weight"))
    found = filled.where(F.col("limit") / F.col("weight") >= level).agg(F.min_by(level, F.struct("cum_weight"))).first()
    share = F.lit(found[0]) * F.col("weight") if found[0] is not None else F.col("limit")
    return filled.select("source", "source_size", F.least(F.col("limit").cast("double"), share).alias("target"))


def _rounded(rows: pa.Table, seed: int) -> pa.Table:
    """Pivotal rounding of ``part`` by ``size``; at most one row keeps a fraction."""
    rows = rows.sort_by([("size", "descending"), ("id", "ascending")])  # so what is left at the end tends to be small
    name = [rows.column(c)[0].as_py() for c in ("source", "round", "block")]
    chance = random.Random(f"{seed} {name!r}")
    sizes, parts = rows.column("size").to_pylist(), rows.column("part").to_pylist()
    held = 0
    for row in range(1, len(parts)):
        if not 0 < parts[held] < 1:
            held = row
            continue
        # The size that may move to the held row, or from it, until one of the two is whole.
        a, b, p, q = sizes[held], sizes[row], parts[held], parts[row]
        up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        moved = up if chance.random() * (up + down) < down else -down
        p, q = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p + moved / a, q - moved / b))
        parts[held], parts[row] = p, q
        held = held if 0 < p < 1 else row
    return rows.set_column(rows.schema.get_field_index("part"), "part", pa.array(parts, pa.float64()))


def _draw(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with every ``part`` 0 or 1. Blocks leave one fraction each, which meet in the next round's blocks."""
    done = rows.where("part = 0")
    now = rows.where("part > 0")
    while True:
        tried = now.groupBy("source", "block").applyInArrow(lambda t: _rounded(t, seed), now.schema)
        tried = materialize_table(tried, "rounded-copies")
        done = done.union(tried.where("part in (0, 1)"))
        left = tried.where("part not in (0, 1)")
        if not left.agg(F.max("block")).first()[0]:
            break
        now = left.withColumns({"round": F.col("round") + 1, "block": F.floor(F.col("block") / BLOCK)})
    # One fraction is left in a source: it is drawn by its own chance.
    draw = F.pmod(F.xxhash64(F.lit(seed), "source", "id"), F.lit(1 << 20)) / (1 << 20)
    return done.union(left.withColumn("part", F.when(draw < F.col("part"), 1.0).otherwise(0.0)))


def mix_sources(sizes: DataFrame, seed: int = 1) -> DataFrame:
    """``id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for rows of the first three.

    A source or an id may be null. Rows of size 0 get no copies. Rows with one
    id are drawn separately.
    """
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    counts = sizes.groupBy(F.col("source").alias("_counted")).agg(F.count(F.lit(1)).alias("rows"))
    targets = materialize_table(
        targets.join(counts, F.col("_source").eqNullSafe(F.col("_counted"))).drop("_counted"), "source-targets"
    )
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(copies).alias("whole"),
        (copies - F.floor(copies)).alias("part"),
        F.lit(0).alias("round"),
        F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("rows") / BLOCK)).alias("block"),
    )
    return _draw(rows, seed).select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("bigint").alias("copies")
    )


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``source`` and ``size`` (words of the whole text; null has none) of documents, written once."""
    size = F.size(words_of(F.col(text_column).cast("string"))).cast("bigint")
    return materialize_table(docs.select(F.col(id_column).alias("id"), "source", size.alias("size")), "document-sizes")
