"""Hard negatives against scores of all anchors with all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from terroir.llm import hard_negatives
from terroir.llm.hard_negatives import mine_hard_negatives


def _by_all_scores(rows):
    usable = {}
    for k, label, vector in rows:
        if k is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int))
            usable[k] = min(usable.get(k, row), row, key=lambda r: r[0])
    found = set()
    for a in (k for k in usable if k % 10 == 0):
        label, vector = usable[a]
        scores = sorted((-int(vector @ v), k) for k, (_, v) in usable.items() if k != a and len(v) == len(vector))
        for p, positive in [(p, k) for p, k in scores if usable[k][0] == label][:5]:
            fitting = [(n, k) for n, k in scores if usable[k][0] != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found |= {(a, positive, rank, k, -p, -n) for rank, (n, k) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("small_tile", [1 << 12, 100])
def test_negatives_equal_all_scores(spark, monkeypatch, small_tile):
    monkeypatch.setattr(hard_negatives, "SMALL_TILE", small_tile)
    noise = np.random.default_rng(7)
    centres = noise.normal(size=(6, 8))
    vectors = (centres[noise.integers(0, 6, 900)] + noise.normal(size=(900, 8)) * 0.7).round(1) / 3
    rows = [(k, int(noise.integers(0, 3)), v.tolist()) for k, v in enumerate(vectors)]
    # Repeated vectors, a repeated id, and rows that can't take part or meet no others.
    rows += [(k + 1000, 1, rows[k % 7][2]) for k in range(60)] + [(20, 9, rows[21][2]), (20, 9, rows[21][2])]
    rows += [(2000, 1, None), (2010, None, rows[0][2]), (2020, 1, [float("nan")] * 8), (2030, 1, [None] * 8), (2040, 1, [])]
    rows += [(2050, 1, [0.0] * 8), (2060, 1, [1.0, 2.0]), (2061, 1, [1.0, 2.1]), (2062, 2, [0.5, 1.0])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "id long, label int, embedding array<float>, rank int, cluster string")
    found = mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    expected = _by_all_scores(rows)
    assert len(found) == len(expected) > 1000 and set(map(tuple, found)) == expected
    assert mine_hard_negatives(table.limit(0), F.col("id") % 10 == 0).collect() == []
