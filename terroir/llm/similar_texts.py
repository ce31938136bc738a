"""Groups of texts whose sets of word shingles are similar: a size-aware join.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold; groups are the connected components of the links. The join treats
sets by their size:

- **Light sets** are small. Sets of sizes ``s`` and ``t`` link exactly when
  they share ``c(s, t)`` shingles, so every light set lists its subsets of
  that fixed size, and equal subsets are links without further checks.
- **Heavy sets** go through inverted lists. Shingles have one global order,
  from rare to common; two linked sets must share one of their first
  shingles in it, so only those are listed, and at the first one that they
  share both must have enough elements left. Lists of rare shingles are short
  and give all their pairs. Long lists are scanned against a few of their
  members, twice, and afterwards only between members that are not yet
  connected, so a large group of near copies costs a few pairs per member.
  Pairs are then checked on their whole sets.

The boundary between light and heavy is the one with the least estimated
cost, from the number of sets of each small size. Texts with equal sets are
one node throughout. Shingles are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.components import connected_components
from terroir.llm.words import mix, shingle_sets, slices
from terroir.operators.materialize import materialize, materialize_table

#: A list with fewer sets gives all its pairs.
SHORT_LIST = 8
#: So many of the commonest shingles are known to every task. The bound only
#: shapes the order of shingles, never the result.
COMMON_SHINGLES = 2_000_000
#: The boundary between light and heavy sets is searched up to this size.
LARGEST_LIGHT = 16
#: Members that a long list is scanned against the second time.
LEADERS = 8
#: Bits of the sketch that tells sets apart before they are compared.
SKETCH_BITS = 512
_PAIR, _LISTED, _SUBSET = 0, 1, 2
#: A set in an inverted list: ``room`` counts its elements from the listed one on, or is not
#: positive for equal subsets: 0 between sets of one size, -1 between sets of two sizes.
_ENTRY = np.dtype([("key", "<u8"), ("set", "<i8"), ("n", "<i4"), ("room", "<i4")])


def needed_overlap(s: int, t: int, percent: int) -> int:
    """Shared elements that sets of these sizes need: ``100 * shared >= percent * union``."""
    return -(-percent * (s + t) // (100 + percent))


def _first(size: int, percent: int) -> int:
    """How many leading elements of a set must include a shared one."""
    return size - -(-percent * size // 100) + 1


def _partner_sizes(size: int, largest: int, percent: int) -> range:
    return range(max(1, -(-percent * size // 100)), min(largest, 100 * size // percent) + 1)


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """Largest light size: the one for which all sets together list the least.

    A light set costs its subsets; a heavy one its leading shingles and the
    reading of its whole set.
    """

    def cost(boundary: int) -> int:
        total = 0
        for size, sets in sizes.items():
            if size <= boundary:
                total += sets * sum(
                    comb(size, needed_overlap(size, t, percent)) for t in _partner_sizes(size, boundary, percent)
                )
            if 100 * size >= percent * (boundary + 1):
                total += sets * (_first(size, percent) + size)
        return total

    return min(range(LARGEST_LIGHT + 1), key=cost)


def _by_bucket(buckets: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """``values`` packed by bucket."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    for bucket, part in zip(found.tolist(), np.split(values[order], starts[1:])):
        yield bucket, part.tobytes()


def _packed_rows(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    buckets, packed = zip(*rows)
    return pa.record_batch([pa.array(buckets, pa.int32()), pa.array(packed, pa.binary())], names=["bucket", "packed"])


def _common_shingles(texts: DataFrame, words: int, bits: int) -> tuple[np.ndarray, np.ndarray, dict[int, int]]:
    """Keys of common shingles in order, their levels (log2 of their count), and the number of small sets by size."""
    shift = np.uint64(64 - bits - 24)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(0), words))
            small = np.bincount([len(s) for s in sets if len(s) <= LARGEST_LIGHT], minlength=LARGEST_LIGHT + 1)
            keys = np.concatenate(sets) >> shift
            low = (keys & np.uint64(0xFFFFFF)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            rows = [*_by_bucket((keys >> np.uint64(24)).astype(np.int32), low), (-1, small.astype("<i8").tobytes())]
            yield _packed_rows(rows)

    def counted(table: pa.Table) -> pa.Table:
        bucket, packed = table.column(0)[0].as_py(), b"".join(table.column(1).to_pylist())
        if bucket < 0:
            sizes = np.frombuffer(packed, "<i8").reshape(-1, LARGEST_LIGHT + 1).sum(axis=0)
            rows = [(-size, int(n), b"") for size, n in enumerate(sizes)]
        else:
            keys = np.zeros((len(packed) // 3, 4), np.uint8)
            keys[:, :3] = np.frombuffer(packed, np.uint8).reshape(-1, 3)
            keys = np.sort(keys.reshape(-1).view("<u4"))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(starts, len(keys)))
            common = counts >= SHORT_LIST
            levels = np.log2(counts[common]).astype(int)
            keys = keys[starts[common]].astype(np.uint64) | np.uint64(bucket << 24)
            rows = [(level, int((levels == level).sum()), keys[levels == level].tobytes()) for level in np.unique(levels).tolist()]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary()))], names=["level", "n", "keys"])

    packed = texts.mapInArrow(listed, "bucket int, packed binary")
    found = materialize(packed.groupBy("bucket").applyInArrow(counted, "level int, n bigint, keys binary"))
    totals = dict(found.groupBy("level").agg(F.sum("n")).collect())
    least, room = max(totals, default=0) + 1, COMMON_SHINGLES
    while least > 1 and totals.get(least - 1, 0) <= room:
        least -= 1
        room -= totals.get(least, 0)
    rows = found.where((F.col("level") >= least) & (F.col("level") > 0)).select("level", "keys").collect()
    keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["keys"], np.uint64) for r in rows)])
    levels = np.repeat(np.array([r["level"] for r in rows], np.uint8), [len(r["keys"]) // 8 for r in rows])
    order = np.argsort(keys)
    return keys[order], levels[order], {-level: n for level, n in totals.items() if level <= 0}


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingle hashes."""
    return int((mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)).astype(np.int64))


def _candidates(texts: DataFrame, words: int, percent: int, bits: int) -> DataFrame:
    """Rows of ``kind``, ``x``, ``y``, ``n``: pairs of sets to check, or entries of long lists or of equal subsets."""
    keys, levels, sizes = _common_shingles(texts, words, bits)
    boundary = light_boundary(sizes, percent)
    shift = np.uint64(64 - bits - 24)
    near = np.zeros(1 << 24, dtype=bool)  # most shingles are found absent here
    near[keys & np.uint64(0xFFFFFF)] = True
    common = texts.sparkSession.sparkContext.broadcast((keys, levels, np.packbits(near)))

    def leading(shingles: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The set's first shingles in the global order, and which of them have long lists."""
        keys, levels, _ = common.value
        own = np.zeros(len(shingles), np.uint8)
        short = shingles >> shift
        maybe = np.flatnonzero(near[short & np.uint64(0xFFFFFF)])
        if len(maybe):
            at = np.minimum(np.searchsorted(keys, short[maybe]), len(keys) - 1)
            hit = keys[at] == short[maybe]
            own[maybe[hit]] = levels[at[hit]]
        count = _first(len(shingles), percent)
        rare = np.flatnonzero(own == 0)[:count]
        if len(rare) == count:
            return shingles[rare], np.zeros(count, dtype=bool)
        order = np.argsort(own, kind="stable")[:count]
        return shingles[order], own[order] > 0

    def subsets(shingles: np.ndarray) -> list[tuple[int, int]]:
        size, out = len(shingles), []
        for t in _partner_sizes(size, boundary, percent):
            low, high = np.uint64(min(size, t)), np.uint64(max(size, t))
            chosen = np.array(list(combinations(mix(shingles), needed_overlap(size, t, percent))), np.uint64)
            keys = mix(chosen.sum(axis=1, dtype=np.uint64) ^ mix(np.array([low << np.uint64(32) | high])))
            out.extend((key, 0 if t == size else -1) for key in keys.tolist())
        return out

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.unpackbits(common.value[2]).view(bool)
        for k, batch in enumerate(slices(batches)):
            parts, long_parts = [], []
            for shingles in shingle_sets(batch.column(0), words):
                size = len(shingles)
                if not size:
                    continue
                name = set_id(shingles)
                if size <= boundary:
                    long_parts.append(np.array([(key, name, size, room) for key, room in subsets(shingles)], _ENTRY))
                if 100 * size >= percent * (boundary + 1):
                    first, long = leading(shingles, near)
                    rows = np.empty(len(first), _ENTRY)
                    rows["key"], rows["set"], rows["n"], rows["room"] = first, name, size, size - np.arange(len(first))
                    parts.append(rows[~long])
                    if long.any():
                        long_parts.append(rows[long])
            rows = np.concatenate([np.zeros(0, _ENTRY), *parts])
            out = list(_by_bucket((rows["key"] >> np.uint64(64 - bits)).astype(np.int32), rows))
            if long_parts:  # not grouped, so any bucket of its own will do
                out.append((-1 - k, np.concatenate(long_parts).tobytes()))
            if out:
                yield _packed_rows(out)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Short lists as pairs, the others as they are. All rows of a bucket are in one partition, sorted."""
        held: list[bytes] = []
        bucket = None
        for batch in batches:
            for b, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if b < 0:
                    yield _entries(np.frombuffer(packed, _ENTRY))
                    continue
                if b != bucket and held:
                    yield _short_lists(np.frombuffer(b"".join(held), _ENTRY), percent)
                    held = []
                bucket = b
                held.append(packed)
        if held:
            yield _short_lists(np.frombuffer(b"".join(held), _ENTRY), percent)

    packed = texts.mapInArrow(listed, "bucket int, packed binary")
    spread = F.when(F.col("bucket") < 0, F.rand(7)).otherwise(F.lit(0.0))  # long lists go anywhere
    return (
        packed.repartition("bucket", spread)
        .sortWithinPartitions("bucket")
        .mapInArrow(paired, "kind int, x bigint, y bigint, n int, room int")
    )


def _entries(rows: np.ndarray) -> pa.RecordBatch:
    kinds = np.where(rows["room"] > 0, _LISTED, _SUBSET).astype(np.int32)
    columns = [kinds, rows["key"].astype(np.int64), rows["set"], rows["n"], rows["room"]]
    return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], names=["kind", "x", "y", "n", "room"])


def _short_lists(rows: np.ndarray, percent: int) -> pa.RecordBatch:
    """All pairs of the sets in each short list; the entries of lists that turn out long."""
    rows = rows[np.lexsort((rows["set"], rows["key"]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows["key"][1:] != rows["key"][:-1]) | (rows["set"][1:] != rows["set"][:-1])
    rows = rows[new]
    starts = np.flatnonzero(np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]]))
    lengths = np.diff(np.append(starts, len(rows)))
    length = np.repeat(lengths, lengths)
    long, rows = rows[length >= SHORT_LIST], rows[(length > 1) & (length < SHORT_LIST)]
    pairs = []
    for lag in range(1, SHORT_LIST - 1):
        a, b = rows[:-lag], rows[lag:]
        room = np.minimum(a["room"], b["room"]).astype(np.int64)
        fits = (a["key"] == b["key"]) & (room * (100 + percent) >= percent * (a["n"].astype(np.int64) + b["n"]))
        pairs.append(np.stack([a["set"][fits], b["set"][fits]], axis=1))
    found = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
    out = _entries(long)
    none = np.zeros(len(found), np.int32)
    both = [none + _PAIR, found[:, 0], found[:, 1], none, none]
    return pa.record_batch(
        [pa.concat_arrays([c, pa.array(np.ascontiguousarray(p, c.type.to_pandas_dtype()))]) for c, p in zip(out.columns, both)],
        names=out.schema.names,
    )


def _membership(ids: DataFrame, bits: int = 24) -> np.ndarray:
    """A bitmap of fixed size in which every id is found (and a few others are)."""
    slot = F.col("id").bitwiseAND((1 << bits) - 1)
    words = ids.groupBy(F.shiftright(slot, 5).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(id & 31 as int))")).alias("word")
    )
    table = words.toArrow()
    bitmap = np.zeros(1 << (bits - 5), np.uint32)
    bitmap[table.column("at").to_numpy()] = table.column("word").to_numpy().astype(np.uint32)
    return bitmap


def sketch(shingles: np.ndarray) -> list[int]:
    """Whether the number of a set's elements in each of ``SKETCH_BITS`` slots is odd, as signed 64-bit words.

    Two sets' sketches differ in at most as many bits as the sets do in
    elements.
    """
    slots = np.bincount((mix(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(slots.astype(bool)).view(np.int64).tolist()


def _sets(docs: DataFrame, words: int, wanted: np.ndarray) -> DataFrame:
    """Every text's ``id``, set name, size and, where the bitmap holds the set, its shingles and their sketch."""
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            names, sizes, packed, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                name = set_id(shingles) if len(shingles) else None
                slot = (name or 0) & (32 * len(bitmap.value) - 1)
                held = name is not None and int(bitmap.value[slot >> 5]) >> (slot & 31) & 1
                names.append(name)
                sizes.append(len(shingles))
                packed.append(shingles.astype("<u8").tobytes() if held else None)
                sketches.append(sketch(shingles) if held else None)
            columns = [batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.record_batch([*columns, pa.array(sketches, pa.list_(pa.int64()))], names=["id", "set", "n", "shingles", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return materialize_table(docs.mapInArrow(named, f"id {kind}, set bigint, n bigint, shingles binary, sketch array<bigint>"), "shingle-sets")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), "<u8") for v in (left, right))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("right"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return materialize(both.mapInArrow(similar, "a bigint, b bigint"))


def _fits(other: F.Column, percent: int) -> F.Column:
    """Whether two entries of a list can be linked sets that share nothing before it."""
    room = F.least(F.col("room"), other["room"]) * (100 + percent)
    subset = (F.col("room") == 0) | (F.col("n") != other["n"])
    return F.when(F.col("room") <= 0, subset).otherwise(room >= (F.col("n") + other["n"]) * percent)


def _near_enough(other: F.Column, percent: int) -> F.Column:
    """Whether the sketches of two sets allow them to share as much as they need to."""
    differing = sum((F.bit_count(F.get("sketch", F.lit(k)).bitwiseXOR(F.get(other["sketch"], F.lit(k)))) for k in range(SKETCH_BITS // 64)), F.lit(0))
    both = F.col("n") + other["n"]
    return differing * (100 + percent) <= both * (100 - percent)


def _apart(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries with their set's ``group``, of the lists that hold more than one."""
    placed = entries.join(groups.withColumnRenamed("node", "y"), "y", "left").select(
        *entries.columns, F.coalesce("component", "y").alias("group")
    )
    several = placed.groupBy("x").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g != h").select("x")
    return materialize(placed.join(several, "x"))


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (the smallest id of the group) of every row.

    Groups join texts whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths, directly or through others.
    A text with fewer words is one shingle; null texts and texts without words
    have size 0 and form groups of their own. Rows with one id are one node,
    whatever their texts. A null id stays null and joins nothing. Other
    columns of ``docs`` are ignored.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    bits = max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2)
    found = materialize_table(_candidates(docs.select("text"), words, percent, bits), "shared-shingles")

    entries = found.where(F.col("kind") != _PAIR)
    # Of equal subsets the leaders are one set of each size, which together reach all links.
    member = F.struct(F.when(F.col("room") <= 0, F.col("n")).alias("size"), "y", "n", "room")
    lists = entries.groupBy("kind", "x").agg(F.min(member).alias("lo"), F.max(member).alias("hi"))
    scanned = materialize(
        entries.join(lists.where("lo != hi"), ["kind", "x"])
        .select("kind", "y", "n", "room", F.explode(F.array("lo", "hi")).alias("other"))
        .where((F.col("y") != F.col("other.y")) & _fits(F.col("other"), percent))
        .select("kind", *_ordered("y", "other.y"))
        .distinct()
    )
    sure = scanned.where(F.col("kind") == _SUBSET).select("a", "b")
    pairs = found.where(F.col("kind") == _PAIR).select(*_ordered("x", "y")).union(
        scanned.where(F.col("kind") == _LISTED).select("a", "b")
    ).distinct()

    long_lists = found.where(F.col("kind") == _LISTED)
    used = found.where(F.col("kind") == _PAIR).select(F.explode(F.array("x", "y")).alias("id")).union(long_lists.select("y"))
    sets = _sets(docs, words, _membership(used))
    whole = sets.where("shingles is not null").groupBy("set").agg(F.first("shingles").alias("shingles"))
    sketches = sets.where("sketch is not null").groupBy(F.col("set").alias("y")).agg(F.first("sketch").alias("sketch"))
    links = _links(pairs, whole, percent).union(sure)

    # Lists whose members are still apart are scanned again, against more members.
    # All lists rank their members alike, so that the same few sets lead in many.
    groups = connected_components(links, "a", "b")
    apart = _apart(long_lists.select("x", "y", "n", "room").distinct(), groups)
    ranked = [F.min(F.struct(F.xxhash64("y", F.lit(k)), "y", "n", "room", "group")).alias(f"m{k}") for k in range(LEADERS)]
    leaders = apart.groupBy("x").agg(*ranked).select("x", F.array_distinct(F.array(*(f"m{k}" for k in range(LEADERS)))).alias("others"))
    met = F.filter("others", lambda o: (o["group"] != F.col("group")) & _fits(o, percent))
    again = apart.join(leaders, "x").select("y", F.explode(met).alias("other")).select(*_ordered("y", "other.y")).distinct()
    again = materialize(again.join(scanned.select("a", "b"), ["a", "b"], "left_anti"))
    links = materialize(links.union(_links(again, whole, percent)))

    # What is apart even then meets pair by pair, if the sketches allow a link.
    apart = _apart(apart.drop("group"), connected_components(links, "a", "b")).join(sketches, "y")
    other = apart.select("x", F.struct("y", "n", "room", "group", "sketch").alias("other"))
    missing = (
        apart.join(other, "x")
        .where((F.col("y") < F.col("other.y")) & (F.col("group") != F.col("other.group")) & _fits(F.col("other"), percent) & _near_enough(F.col("other"), percent))
        .select(F.col("y").alias("a"), F.col("other.y").alias("b"))
        .distinct()
        .join(scanned.select("a", "b").union(again), ["a", "b"], "left_anti")
    )
    links = links.union(_links(missing, whole, percent))

    names = sets.select("id", "set", "n")
    reused = names.groupBy("id").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("id is not null and a != b")
    reused = names.join(reused.select("id", "a"), "id").select("a", F.col("set").alias("b"))
    groups = connected_components(links.union(reused), "a", "b").withColumnRenamed("node", "set")
    placed = names.join(groups, "set", "left").withColumn("group", F.coalesce("component", "set"))
    least = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return placed.join(least, "group", "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"),
    )
