"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed runs of two and three letters (everything else counts as a
space), weighed by their frequency in the text and by how few documents hold
them. Document frequencies come from all labelled documents given for
learning. The weights are fitted by following the regularised leader with an
elastic-net penalty, which leaves most of them at zero, on a bounded sample;
a temperature fitted on documents that the weights haven't seen turns scores
into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.operators.materialize import materialize_table

#: Documents of each language that the weights are fitted on, at most (on average).
SAMPLE = 1500
#: Buckets for runs of one length.
BUCKETS = 1 << 16
FEATURES = 2 * BUCKETS
PASSES = 3
RATE, LASSO, RIDGE = 0.5, 1e-3, 1e-3
#: Brings features, which are shares of a text, to the order of one.
SCALE = 30.0
_PART = 1 << 11
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """Feature numbers of all runs of two and three characters, in any order."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    letters[(letters < 0x61) | (letters > 0x7A) & (letters < 0xAA)] = 0x20
    pairs = letters[:-1] * np.uint32(0x9E3779B1) ^ letters[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) ^ letters[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs >> 16, (triples >> 16) + BUCKETS]).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # by feature and language, with the document weights multiplied in
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        total, found = np.zeros(len(self.languages)), 0
        for i in range(0, len(text), 1 << 20):
            numbers = ngrams(text[i : i + (1 << 20)])
            total += self.weights.take(numbers, axis=0).sum(axis=0, dtype=float)
            found += len(numbers)
        chances = _softmax((total / found + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _corpus(docs: DataFrame) -> tuple[np.ndarray, int, list[tuple[str, np.ndarray, np.ndarray]]]:
    """Documents with each feature, all documents, and language, features and shares of the sampled ones."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, seen, total = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool), 0
        kinds = [pa.int32(), pa.string(), pa.binary(), pa.binary()]
        names = ["part", "lang", "numbers", "shares"]
        for batch in batches:
            for text, language, sampled in zip(*(c.to_pylist() for c in batch.columns)):
                numbers = ngrams(text or "")
                seen[:] = False
                seen[numbers] = True
                frequency += seen
                total += 1
                if sampled and any(map(str.isalpha, text or "")):
                    counts = np.bincount(numbers, minlength=FEATURES)
                    held = np.flatnonzero(counts)
                    row = [-1, language, held.astype("<i4").tobytes(), (counts[held] / len(numbers)).tobytes()]
                    yield pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names=names)
        parts = [frequency[i : i + _PART].tobytes() for i in range(0, FEATURES, _PART)] + [np.array([total]).tobytes()]
        columns = [range(len(parts)), [None] * len(parts), parts, [None] * len(parts)]
        yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)

    def summed(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in rows.column("numbers").to_pylist())
        return pa.table({"part": rows.column("part")[:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    found = materialize_table(docs.mapInArrow(counted, "part int, lang string, numbers binary, shares binary"), "ngrams")
    parts = found.where("part >= 0").select("part", "numbers").groupBy("part").applyInArrow(summed, "part int, numbers binary")
    sums = [np.frombuffer(r["numbers"], np.int64) for r in sorted(parts.collect())]
    sampled = found.where("part < 0").orderBy("lang", F.xxhash64("numbers"), "numbers").collect()
    rows = [(r["lang"], np.frombuffer(r["numbers"], "<i4"), np.frombuffer(r["shares"])) for r in sampled]
    if not sums:
        return np.zeros(FEATURES), 0, []
    return np.concatenate(sums[:-1]), int(sums[-1][0]), rows


def _temperature(scores: np.ndarray, gold: np.ndarray) -> float:
    """The temperature under which the right languages are most likely."""
    choices = np.exp(np.linspace(-3, 3, 121))
    loss = [-np.log(_softmax(scores / t)[np.arange(len(gold)), gold] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_languages(docs: DataFrame, learn: Column, text_column: str = "text", language: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """A model from the rows where ``learn`` holds and the language is known.

    All of these rows count for the document frequencies; the weights see a
    sample by the hash of the id, of ``SAMPLE`` rows per language on average.
    """
    known = docs.where(learn & F.col(language).isNotNull())
    sizes = dict(known.groupBy(language).count().collect())
    if not sizes:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE / n)))), F.col(language))
    chance = F.pmod(F.xxhash64(F.lit("languages"), id_column), F.lit(1 << 20)) / (1 << 20)
    frequency, total, rows = _corpus(known.select(text_column, language, (chance < share).alias("sampled")))
    languages = sorted(sizes)
    rarity = SCALE * (np.log((1 + total) / (1 + frequency)) + 0.1)

    order = np.random.default_rng(3).permutation(len(rows))
    calibration, training = order[: len(rows) // 5], order[len(rows) // 5 :]
    # Following the regularised leader: sums of gradients (less a pull to the weights) and of their squares.
    leader, squares = np.zeros((2, FEATURES + 1, len(languages)))
    prepared = [
        (languages.index(name), np.append(numbers, FEATURES), np.append(shares * rarity[numbers], 1.0)) for name, numbers, shares in rows
    ]

    def weights_of(at) -> np.ndarray:
        z = leader[at]
        shrunk = np.where(np.abs(z) > LASSO, np.sign(z) * LASSO - z, 0.0)
        return shrunk / ((1 + np.sqrt(squares[at])) / RATE + RIDGE)

    for _ in range(PASSES):
        for k in training:
            gold, numbers, values = prepared[k]
            weights = weights_of(numbers)
            wrong = _softmax(values @ weights)
            wrong[gold] -= 1
            slope = values[:, None] * wrong
            step = (np.sqrt(squares[numbers] + slope**2) - np.sqrt(squares[numbers])) / RATE
            leader[numbers] += slope - step * weights
            squares[numbers] += slope**2
    weights = weights_of(slice(None))
    tried = calibration if len(calibration) else training
    scores = np.array([prepared[k][2] @ weights[prepared[k][1]] for k in tried]).reshape(-1, len(languages))
    heat = _temperature(scores, np.array([prepared[k][0] for k in tried])) if len(tried) else 1.0
    return LanguageModel(languages, (weights[:-1] * rarity[:, None]).astype(np.float32), weights[-1], heat)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` for each whole text.

    A null text, or one without letters, is ``und`` with score 0. Existing
    columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(at).to_pylist()]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.record_batch([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predicted, schema)
