"""Near-duplicate vectors by cosine, within labels: quantised tiles, exact decisions.

Distinct vectors of a label are packed into tiles. Two tiles meet as 8-bit
codes: their product is exact and fast, and each vector's own rounding error
bounds how far it is from the true cosine. Only pairs that could reach the
threshold within those bounds are computed again in double precision. A pair
of tiles puts out link counts and a spanning forest of its links, so groups of
near copies never become lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm.components import connected_components
from terroir.operators.materialize import materialize_table

#: Vectors in a tile, on average.
TILE = 1024
#: Pairs computed again at once.
PAIRS_AT_ONCE = 1 << 16


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127 of unit vectors, their scales, and the length of each rounding error.

    The codes are whole numbers in single precision: their products stay exact
    up to about a thousand dimensions, longer vectors take double precision.
    """
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    error = np.linalg.norm(vectors - codes * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12
    return codes.astype(np.float32 if vectors.shape[1] * 127**2 < 1 << 24 else np.float64), scale, error


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of rows whose cosine reaches the threshold."""
    units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b)]
    (p, p_scale, p_error), (q, q_scale, q_error) = map(quantised, units)
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|
    slack = p_error[:, None] + (1 + p_error[:, None]) * q_error
    i, j = np.nonzero((p @ q.T) * p_scale[:, None] * q_scale + slack >= threshold - 1e-9)
    lengths = [np.linalg.norm(x, axis=1) for x in (a, b)]
    keep = [np.zeros(0, bool)]
    for k in range(0, len(i), PAIRS_AT_ONCE):
        s, t = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
        keep.append(np.einsum("ij,ij->i", a[s], b[t]) / (lengths[0][s] * lengths[1][t]) >= threshold)
    kept = np.concatenate(keep)
    return i[kept], j[kept]


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the given edges connect, one at most for each node."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[u], root[v])
        following = root.copy()
        np.minimum.at(following, u, least)
        np.minimum.at(following, v, least)
        following = following[following]
        if (following == root).all():
            break
        root = following
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _usable(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and packed ``vector`` (null if it can't be compared) of every row."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for label, vector in zip(batch.column(1), batch.column(2)):
                values = np.array([], float)
                if label.is_valid and vector.is_valid and not vector.values.null_count:
                    values = vector.values.to_numpy(zero_copy_only=False).astype(float)
                out.append(values.tobytes() if np.isfinite(values).all() and values.any() else None)
            yield pa.record_batch([*batch.columns[:2], pa.array(out, pa.binary())], names=["id", "label", "vector"])

    id_kind, label_kind = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))
    return vectors.mapInArrow(packed, f"id {id_kind}, label {label_kind}, vector binary")


def _packed_tile(rows: pa.Table) -> pa.Table:
    whole = {c: np.array(rows.column(c).to_pylist(), np.int64).tobytes() for c in ("first", "copies")}
    values = [rows.column(c)[0] for c in ("label", "size", "tile", "tiles")]
    values += [whole["first"], whole["copies"], b"".join(rows.column("vector").to_pylist())]
    kinds = [*(rows.schema.field(c).type for c in ("label", "size", "tile", "tiles")), *[pa.binary()] * 3]
    names = ["label", "size", "tile", "tiles", "first", "copies", "vectors"]
    return pa.table([pa.array([v.as_py() if isinstance(v, pa.Scalar) else v], k) for v, k in zip(values, kinds)], names=names)


def similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` for rows of ``id``, ``label`` and ``embedding``.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``threshold``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable. A null
    label, and a vector that is null, empty, zero or holds a null or a number
    that isn't finite, links with nothing. Other columns are ignored.
    """
    rows = materialize_table(_usable(vectors.select("id", "label", "embedding")), "vectors")
    valid = rows.where("vector is not null and id is not null")
    points = valid.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    points = points.withColumn("size", F.octet_length("vector"))
    counts = points.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("first"), F.col("tiles")).cast("int").alias("tile")
    dealt = points.join(counts, ["label", "size"]).select("label", "size", tile, "tiles", "first", "copies", "vector")
    label = dealt.schema["label"].dataType.simpleString()
    tiles = materialize_table(
        dealt.groupBy("label", "size", "tile").applyInArrow(
            _packed_tile,
            f"label {label}, size int, tile int, tiles int, first binary, copies binary, vectors binary",
        ),
        "vector-tiles",
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, copies = ([np.frombuffer(row[c + s], np.int64) for s in ("", "2")] for c in ("first", "copies"))
                a, b = (np.frombuffer(row["vectors" + s]).reshape(-1, row["size"] // 8) for s in ("", "2"))
                i, j = tile_links(a, b, threshold)
                if row["same"]:
                    i, j = i[i < j], j[i < j]
                counts = [np.zeros(len(x), np.int64) for x in (a, b)]
                np.add.at(counts[0], i, copies[1][j])
                np.add.at(counts[1], j, copies[0][i])
                node, root = _forest(first[0][i], first[1][j])
                seen = [c > 0 for c in counts]
                ids = np.concatenate([first[0][seen[0]], first[1][seen[1]], node])
                links = np.concatenate([counts[0][seen[0]], counts[1][seen[1]], np.zeros(len(node), np.int64)])
                other = pa.array([None] * (len(ids) - len(node)) + root.tolist(), pa.int64())
                yield pa.record_batch([pa.array(ids), pa.array(links), other], names=["u", "n", "v"])

    second = tiles.select("label", "size", F.col("tile").alias("other"), *(F.col(c).alias(c + "2") for c in ("first", "copies", "vectors")))
    pairs = tiles.withColumn("other", F.explode(F.sequence("tile", F.col("tiles") - 1))).join(second, ["label", "size", "other"])
    found = materialize_table(
        pairs.withColumn("same", F.col("tile") == F.col("other")).mapInArrow(linked, "u bigint, n bigint, v bigint"), "vector-links"
    )
    links = found.where("v is null").groupBy(F.col("u").alias("first")).agg(F.sum("n").alias("n"))
    # Rows with one id are one node.
    twice = valid.join(points.select("label", "vector", "first"), ["label", "vector"]).where("id != first").select(F.col("id").alias("u"), F.col("first").alias("v"))
    groups = connected_components(found.where("v is not null").select("u", "v").union(twice)).withColumnRenamed("node", "id")
    known = points.join(links, "first", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.join(known, ["label", "vector"], "left")
        .join(groups, "id", "left")
        .select(
            "id",
            F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
