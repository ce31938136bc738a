"""The operators of this subpackage applied to the tables of a folder.

Every function takes the session and the folder that holds the tables as
Parquet, reads the whole table and returns one row per document, vector or
page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.bpe import read_merges, read_ranks
from terroir.llm.embeddings import similar_vectors
from terroir.llm.language import fit_languages, identify_languages
from terroir.llm.license_templates import NOTICES, PHRASES
from terroir.llm.licenses import Template, find_licenses
from terroir.llm.main_text import extract_main_text
from terroir.llm.mixing import mix_sources, sized_documents
from terroir.llm.personal_data import KINDS, find_personal_data
from terroir.llm.quality import fit_normal_texts, judge_texts, text_statistics
from terroir.llm.similar_texts import similar_groups
from terroir.llm.tokens import count_tokens, decode_ids, encode_texts
from terroir.llm.urls import Rule, judge_urls
from terroir.operators.materialize import materialize_table

#: Tokens that fit a training example.
TOKEN_LIMIT = 512


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of five-word shingles and its group of documents at least 80% alike."""
    return similar_groups(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training example."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_merges(_tokenizer("byte_bpe_50k.json"))).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, vocabulary).drop("text"), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    statistics = materialize_table(text_statistics(_table(spark, tables_dir, "documents")).drop("text"), "text-statistics")
    return judge_texts(statistics, fit_normal_texts(statistics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at their target sizes."""
    mixed = mix_sources(sized_documents(_table(spark, tables_dir, "documents")))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: the patterns' findings counted and digested, and all spans listed."""
    found = find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("bigint")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding with near copies of its label, its group, and whether it stands for the group."""
    vectors = _table(spark, tables_dir, "embeddings").withColumnRenamed("vec_id", "id")
    found = similar_vectors(vectors).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    texts = extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs, ~held_out)
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


#: Rules for whole domains and for parts of sites.
URL_RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host and path of each page's URL, the rule that fits it, and whether it is allowed."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names: the places of the short phrases, and the labels of these and of whole notices.

    ``score`` is the share of the words that belong to such wording.
    """
    phrases = [Template(f"phrase {label}", label, wording) for label, wording in PHRASES.items()]
    notices = [Template(f"notice {k}", label, wording) for k, (label, wording) in enumerate(NOTICES)]
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs, [*phrases, *notices]).select("doc_id", "licenses.*")
    base = F.filter("matches", lambda m: m["template"].startswith("phrase "))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide("n_covered", "n_words"), F.lit(0.0)).alias("score"),
    )
