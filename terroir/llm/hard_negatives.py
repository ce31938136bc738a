"""Hard negatives for contrastive training: near vectors of other labels, found exactly.

Anchors are clustered by direction. In each tile of the table, every cluster
sorts the candidates once by an upper bound of what any of its members can
score with them, from the angles to the cluster's centre and its widest
member. All members walk this one list, and each stops where the bound proves
that nothing further on can count. Tiles hold a bounded number of vectors,
dealt by id, so a frequent label is spread over all of them.

Scores are inner products of fixed-point vectors, whole numbers, so that ties
are real ties and every machine agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.operators.materialize import materialize_table

#: Vectors in a tile, on average: fewer while there are fewer tiles than tasks, down to the lower number.
TILE = 1 << 16
SMALL_TILE = 1 << 12
#: Anchors that share a list at most, and on average.
SHARING = 512
CLUSTER = 128
#: Anchors that the centres of the clusters are fitted on.
FITTED_ON = 4096
#: Candidates looked at between two checks of who may stop.
STRIDE = 512


def _fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label``, ``anchor`` and packed whole-number ``vector`` of every row that can take part."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column("embedding"):
                values = np.array([], float)
                if vector.is_valid and not vector.values.null_count:
                    values = vector.values.to_numpy(zero_copy_only=False).astype(float)
                out.append(np.floor(values * scale).tobytes() if len(values) and np.isfinite(values).all() else None)
            yield pa.record_batch([*batch.columns[:3], pa.array(out, pa.binary())], names=["id", "label", "anchor", "vector"])

    label = vectors.schema["label"].dataType.simpleString()
    usable = vectors.where("id is not null and label is not null")
    return usable.mapInArrow(packed, f"id bigint, label {label}, anchor boolean, vector binary").where("vector is not null")


def _directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def _centres(vectors: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Directions that split the vectors into clusters (k-means on the sphere)."""
    units = _directions(vectors)
    centres = units[np.linspace(0, len(units) - 1, number).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _directions(sums), centres)
    return centres


def _clustered(anchors: DataFrame, count: int) -> DataFrame:
    """Anchors with their ``cluster``; the centres are fitted on ``FITTED_ON`` anchors at most, drawn by a hash of their ids."""
    sample: dict[int, list[bytes]] = {}
    for row in anchors.orderBy(F.xxhash64("id"), "id").limit(FITTED_ON).select("vector").collect():
        sample.setdefault(len(row["vector"]), []).append(bytes(row["vector"]))
    centres = {}
    for size, vectors in sample.items():
        expected = count * len(vectors) / sum(map(len, sample.values()))
        number = min(round(expected / CLUSTER) + 1, len(vectors), FITTED_ON // 16)
        centres[size] = _centres(np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1), number)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = []
            for vector in batch.column("vector").to_pylist():
                known = centres.get(len(vector))
                nearest.append(0 if known is None else int((known @ np.frombuffer(vector)).argmax()))
            yield pa.record_batch([*batch.columns, pa.array(nearest, pa.int32())], names=[*batch.schema.names, "cluster"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema.fields)
    return anchors.mapInArrow(found, f"{kinds}, cluster int")


class Tile:
    """Candidates of one size: ids, labels and vectors, one row for each id."""

    def __init__(self, ids: list[int], labels: list, vectors: list[bytes]):
        if len(set(ids)) < len(ids):  # of rows with one id, the least counts
            least: dict = {}
            for row in zip(ids, labels, vectors):
                least[row[0]] = min(least.get(row[0], row), row)
            ids, labels, vectors = zip(*least.values())
        self.ids = np.array(ids, np.int64)
        self.codes = {label: k for k, label in enumerate(dict.fromkeys(labels))}
        self.labels = np.array([self.codes[label] for label in labels])
        self.vectors = np.frombuffer(b"".join(vectors)).reshape(len(ids), -1)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.units = _directions(self.vectors)


def shared_list(tile: Tile, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the candidates by falling bound, and the bounds: no member scores more than its length times the bound."""
    units = _directions(members)
    centre = _directions(units.sum(0, keepdims=True))[0]
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(tile.units @ centre, -1, 1))
    # The slack covers rounding, of arccos near 1 above all.
    bounds = tile.lengths * (np.cos(np.clip(angles - widest - 1e-6, 0, np.pi)) + 1e-9)
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


class _Best:
    """The best ``k`` candidates of each of a number of searches: highest score, then smallest id."""

    def __init__(self, searches: int, k: int):
        self.k, self.least = k, np.full(searches, -np.inf)
        self.search, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(search):
            return
        search, score, ids = (np.concatenate(pair) for pair in ((self.search, search), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, search))
        search = search[order]
        first = np.searchsorted(search, search)
        rank = np.arange(len(search)) - first
        kept = order[rank < self.k]
        self.least[search[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.search, self.score, self.id = search[rank < self.k], score[kept], ids[kept]


def walk(
    tile: Tile, ids: np.ndarray, labels: np.ndarray, members: np.ndarray, k: int, same_label: bool, low: np.ndarray, high: np.ndarray
) -> _Best:
    """The best ``k`` candidates with scores from ``low`` to ``high`` in each search, of the member's label or of others.

    ``low`` and ``high`` have a row for each member and a column for each of
    its searches.
    """
    order, bounds = shared_list(tile, members)
    lengths = np.linalg.norm(members, axis=1)
    best = _Best(low.size, k)
    for start in range(0, len(order), STRIDE):
        needed = np.maximum(low, best.least.reshape(low.shape))
        # Equal scores may still win by id, so only a bound below what is needed ends the walk.
        open_members = np.flatnonzero(((lengths * bounds[start])[:, None] >= needed).any(1) & (low <= high).any(1))
        if not len(open_members):
            break
        places = order[start : start + STRIDE]
        scores = members[open_members] @ tile.vectors[places].T
        fits = (labels[open_members, None] == tile.labels[places]) == same_label
        fits &= ids[open_members, None] != tile.ids[places]
        for search in range(low.shape[1]):
            within = fits & (scores >= needed[open_members, search, None]) & (scores <= high[open_members, search, None])
            i, j = np.nonzero(within)
            best.add(open_members[i] * low.shape[1] + search, scores[i, j], tile.ids[places[j]])
    return best


def _pieces(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows with equal keys, in order; a long stretch comes in several pieces."""
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1 if batch.num_rows > 1 else []
        for a, b in zip([0, *changes], [*changes, batch.num_rows]):
            if b > a:
                yield tuple(c[a] for c in columns), batch.slice(a, b - a)


def _searched(rows: DataFrame, anchors: DataFrame, tiles: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id``, number of its ``search``, ``id`` and ``score`` of the best candidates in each tile.

    ``anchors`` holds the bounds of its searches as packed ``low`` and ``high``.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, tile = None, [], None
        for (number, size, kind, _), piece in _pieces(batches, ["tile", "size", "kind", "cluster"]):
            if (number, size) != current:
                current, parts, tile = (number, size), [], None
            if kind == 0:
                parts.append(piece.select(["id", "label", "vector"]))
                continue
            if tile is None and parts:
                columns = pa.Table.from_batches(parts)
                parts, tile = [], Tile(*(c.to_pylist() for c in columns.columns))
            if tile is None:
                continue
            for block in (piece.slice(a, SHARING) for a in range(0, piece.num_rows, SHARING)):
                ids = block.column("id").to_numpy()
                labels = np.array([tile.codes.get(label, -1) for label in block.column("label").to_pylist()])
                members, low, high = (np.frombuffer(b"".join(block.column(c).to_pylist())).reshape(len(ids), -1) for c in ("vector", "low", "high"))
                best = walk(tile, ids, labels, members, k, same_label, low, high)
                member, search = np.divmod(best.search, low.shape[1])
                columns = [ids[member], search.astype(np.int32), best.id, best.score.astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor_id", "search", "id", "score"])

    size = F.octet_length("vector").alias("size")
    nothing = F.lit(None).cast("binary")
    dealt = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    candidates = rows.select(dealt.alias("tile"), size, F.lit(0).alias("kind"), F.lit(0).alias("cluster"), "id", "label", "vector", nothing.alias("low"), nothing.alias("high"))
    every = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    asking = anchors.select(every.alias("tile"), size, F.lit(1).alias("kind"), "cluster", "id", "label", "vector", "low", "high")
    # More partitions than tiles, so that few tiles share one.
    together = candidates.union(asking).repartition(4 * tiles, "tile").sortWithinPartitions("tile", "size", "kind", "cluster", "id")
    return together.mapInArrow(searched, "anchor_id bigint, search int, id bigint, score bigint")


def _first(found: DataFrame, searches: list[str], k: int) -> DataFrame:
    """The best ``k`` of all tiles, with their ``rank``."""
    order = Window.partitionBy(*searches).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """Negatives that score almost as high as the positives of each anchor.

    ``vectors`` holds a whole-number ``id``, a ``label`` and an ``embedding``;
    ``anchor`` tells which rows are anchors. An anchor's positives are the
    ``positives`` rows of its label that score highest with it. For each of
    them, the result has the ``negatives`` best rows of other labels that
    score from ``least`` to ``most`` per cent of the positive: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Smaller ids win ties.

    Components are multiplied by ``scale`` and rounded down; scores are exact
    up to 2^53. Rows without id, label or vector, or with a component that is
    null or not finite, take no part; neither do empty vectors. Vectors of
    different lengths don't meet. Of rows with one id, the one with the
    smallest label and vector counts. Other columns are ignored.
    """
    chosen = vectors.select("id", "label", F.coalesce(anchor, F.lit(False)).alias("anchor"), "embedding")
    rows = materialize_table(_fixed_point(chosen, scale), "fixed-point-vectors")
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    tiles = max(-(-count // TILE), min(tasks, -(-count // SMALL_TILE)), 1)
    once = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = materialize_table(_clustered(once, asking), "anchors")

    endless = [np.array([x]).tobytes() for x in (-np.inf, np.inf)]
    unbounded = anchors.withColumns({"low": F.lit(endless[0]), "high": F.lit(endless[1])})
    near = _first(_searched(rows, unbounded, tiles, positives, same_label=True), ["anchor_id"], positives)
    named = [F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("search")]
    near = materialize_table(near.select("anchor_id", *named), "positives")

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = [], []
            for scores in batch.column("scores").to_pylist():
                score = np.array(scores, np.int64)
                absent = np.full(positives - len(score), np.inf)
                low.append(np.concatenate([-(-score * least // 100), absent]).tobytes())
                high.append(np.concatenate([score * most // 100, -absent]).tobytes())
            yield pa.record_batch([batch.column("id"), pa.array(low, pa.binary()), pa.array(high, pa.binary())], names=["id", "low", "high"])

    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("search", "positive_score"))).alias("scores"))
    limits = scores.select("id", F.col("scores.positive_score").alias("scores")).mapInArrow(bounds, "id bigint, low binary, high binary")
    found = _first(_searched(rows, anchors.join(limits, "id"), tiles, negatives, same_label=False), ["anchor_id", "search"], negatives)
    return found.join(near, ["anchor_id", "search"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
