"""URL filters: rules for hosts and paths, and a classifier for what they leave open.

Names in hosts are often words written together. A unigram model over words
that stand alone in URLs splits them by the most likely cut, and a multinomial naive Bayes
model scores the words of host and path. It learns from the URLs themselves:
those with several words that are rarely seen outside unwanted sites are
examples of such sites, those without any are examples of wanted ones, and
every other word gets its weight from the company it keeps. URLs with one such
word are left out at first; then the model is fitted again on its own
probabilities for them (expectation maximisation).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.operators.materialize import materialize_table

#: Words that mark unwanted sites.
UNWANTED = frozenset(
    "ads adserver adult banner bet betting bonus casino cheap cialis crack deals escort farm free gambling jackpot keygen loan loans lottery nude "
    "payday pharma pills poker porn replica sex slots spam torrent track tracker tracking viagra warez win xxx".split()
)
#: So many of these words in host and path make a URL an example of an unwanted site.
MARKS = 2
#: How often the model is fitted again, and the steps in which it counts probabilities, so that sums are exact.
ROUNDS, WHOLE = 5, 1024
#: The splitting knows words with at least this share of all counts, so at most 200,000, and they are the same in a larger
#: table of the same kind; and the longest of them.
LEAST_SHARE, LONGEST = 1 / 200_000, 24
BUCKETS = 1 << 16
PRIOR = 100
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for texts without ``://``."""
    found = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(found(r"(?s)^.*?://([^/?#]*)"), _UPPER, _LOWER), found(r"(?s)^.*?://[^/?#]*([^?#]*)")


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls. ``rules`` is a short list."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


class Segmenter:
    """Splits names written together by the most likely words."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values()) + 1
        self.scores = {word: log(n / total) for word, n in counts.items()}
        self.unknown = log(LEAST_SHARE)

    def split(self, name: str) -> list[str]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for begin in range(max(0, end - LONGEST), end):
                word = name[begin:end]
                # An unknown word costs more with every letter.
                score = self.scores.get(word, self.unknown - 3.0 * len(word))
                options.append((best[begin] + score, begin))
            score, begin = max(options)
            best.append(score)
            back.append(begin)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return words[::-1]


def url_words(host: str, path: str, segmenter: Segmenter) -> list[str]:
    """Words of the split host name and of the path. The last label of a host is no word."""
    names = _WORD.findall(host.rpartition(".")[0])
    return [w for name in names for w in segmenter.split(name)] + [f"/{w}" for w in _WORD.findall(path.lower())]


def _bucket(word: str) -> int:
    return crc32(word.encode()) % BUCKETS


@dataclass(frozen=True)
class UrlModel:
    segmenter: Segmenter
    weights: np.ndarray  # of each bucket of words, positive for unwanted sites
    prior: float

    def unwanted(self, host: str, path: str) -> float:
        """Log odds that a URL belongs to an unwanted site."""
        return self.score([_bucket(w) for w in url_words(host, path, self.segmenter)])

    def score(self, buckets: list[int]) -> float:
        return self.prior + float(self.weights[buckets].sum()) if buckets else self.prior


def fit_urls(urls: DataFrame) -> UrlModel:
    """The model from ``host`` and ``path`` of all URLs. Its size is bounded, whatever their number."""
    # Names with hyphens are cut by their owners, and so are paths; other names may be several words.
    names = F.filter(F.split(F.regexp_replace("host", r"\.[^.]*$", ""), r"\."), lambda name: name.contains("-"))
    written = F.concat_ws(" ", names, F.translate("path", _UPPER, _LOWER))
    words = urls.select(F.explode(F.split(written, "[^a-z]+")).alias("word"))
    counts = materialize_table(words.where(F.length("word").between(2, LONGEST)).groupBy("word").count(), "url-word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = dict(counts.where(F.col("count") >= total * LEAST_SHARE).collect())
    least = max(1, sum(frequent.values()) // 1000)
    segmenter = Segmenter(frequent | {w: max(least, frequent.get(w, 0)) for w in UNWANTED})
    shared = urls.sparkSession.sparkContext.broadcast(segmenter)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [url_words(host, path, shared.value) for host, path in zip(*(c.to_pylist() for c in batch.columns[:2]))]
            marks = [len(UNWANTED.intersection(w.lstrip("/") for w in words)) for words in found]
            buckets = [sorted(map(_bucket, words)) for words in found]
            columns = [pa.array(buckets, pa.list_(pa.int32())), pa.array(marks, pa.int32()), batch.column(2)]
            yield pa.record_batch(columns, names=["buckets", "marks", "n"])

    # Each host and path is split once, however often it comes.
    distinct = urls.groupBy("host", "path").count()
    words = distinct.mapInArrow(split, "buckets array<int>, marks int, n bigint")
    sites = materialize_table(words.groupBy("buckets", "marks").agg(F.sum("n").alias("n")), "url-words")
    model = _fit(sites, segmenter, None)
    for _ in range(ROUNDS):
        model = _fit(sites, segmenter, model)
    return model


def _fit(sites: DataFrame, segmenter: Segmenter, last: UrlModel | None) -> UrlModel:
    """The model from the examples, and from the URLs with too few marks by their probability under the ``last`` one."""
    shared = sites.sparkSession.sparkContext.broadcast(last and UrlModel(Segmenter({}), last.weights, last.prior))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        seen, sites = np.zeros((2, BUCKETS), np.int64), [0, 0]
        for batch in batches:
            for buckets, marks, n in zip(*(c.to_pylist() for c in batch.columns)):
                if 0 < marks < MARKS:
                    if not last:
                        continue
                    unwanted = round(WHOLE / (1 + exp(-max(-50.0, min(50.0, last.score(buckets))))))
                else:
                    unwanted = WHOLE * (marks >= MARKS)
                for kind, share in enumerate((WHOLE - unwanted, unwanted)):
                    sites[kind] += n * share
                    np.add.at(seen[kind], buckets, n * share)
        kind, bucket = np.nonzero(seen)
        columns = [np.append(kind, [0, 1]), np.append(bucket, [-1, -1]), np.append(seen[kind, bucket], sites)]
        yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["kind", "bucket", "n"])

    sums = sites.mapInArrow(counted, "kind bigint, bucket bigint, n bigint").groupBy("kind", "bucket").agg(F.sum("n").alias("n"))
    seen, total = np.zeros((2, BUCKETS)), [1.0, 1.0]
    for kind, bucket, n in sums.collect():
        if bucket < 0:
            total[kind] += n / WHOLE
        else:
            seen[kind, bucket] += n / WHOLE
    # Words that a kind of site hasn't shown yet have their frequency among all sites, at the weight of PRIOR words.
    overall = (seen.sum(axis=0) + 0.1) / (seen.sum() + 0.1 * BUCKETS)
    chances = np.log((seen + PRIOR * overall) / (seen.sum(axis=1, keepdims=True) + PRIOR))
    return UrlModel(segmenter, chances[1] - chances[0], log(total[1] / total[0]))


def judge_urls(pages: DataFrame, rules: list[Rule], url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict``.

    Where no rule fits, the model decides; a null URL, or one without
    ``://``, has empty parts and is allowed. Existing columns of these names
    are replaced.
    """
    host, path = url_parts(F.col(url_column))
    parts = pages.withColumn("_host", host).withColumn("_path", path).drop("host", "path", "rule", "verdict")
    name, verdict = longest_rule(F.col("_host"), F.col("_path"), rules)
    parts = parts.withColumns({"_rule": name, "_verdict": verdict})
    model = fit_urls(materialize_table(parts.select(F.col("_host").alias("host"), F.col("_path").alias("path")), "url-parts"))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    at = [parts.columns.index(c) for c in ("_host", "_path", "_verdict")]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            verdicts = [
                verdict or ("block" if host and model.unwanted(host, path) > 0 else "allow")
                for host, path, verdict in zip(*(batch.column(i).to_pylist() for i in at))
            ]
            columns = [c for i, c in enumerate(batch.columns) if i != at[2]]
            yield pa.record_batch([*columns, pa.array(verdicts, pa.string())], names=[*(n for n in batch.schema.names if n != "_verdict"), "_verdict"])

    schema = T.StructType([f for f in parts.schema.fields if f.name != "_verdict"]).add("_verdict", "string")
    return parts.mapInArrow(judged, schema).withColumnsRenamed(
        {"_host": "host", "_path": "path", "_rule": "rule", "_verdict": "verdict"}
    )
