"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

import random
from collections import Counter

from corpus_pipeline import keep_one_of_each_group, mix_to_weights

SCHEMA = "doc_id long, text string, source string"


def test_mix_of_documents_without_ids_meets_the_targets(spark):
    chance = random.Random(8)
    rows = [(None, " ".join("w" * chance.randrange(20, 60)), source) for source in "abc" for _ in range(200)]
    size = sum(len(text.split()) for _, text, _ in rows)
    taken = Counter()
    for row in mix_to_weights(spark, spark.createDataFrame(rows, SCHEMA), "").collect():
        taken[row["source"]] += len(row["text"].split())
    assert all(abs(taken[source] - size * weight / 6) <= 60 for weight, source in enumerate("abc", 1))


def test_different_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "pqrs"]
    rows = [(1, texts[0], "a"), (1, texts[1], "b"), (2, texts[1], "a"), (3, texts[2], "a"), (None, texts[2], "b"), (None, texts[3], "b"), (4, None, "a")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == Counter(rows[k] for k in (0, 1, 3, 5, 6))
