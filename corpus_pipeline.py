"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before has kept
and the tables folder, and returns a DataFrame. All but the last return the
columns of ``documents``. Between stages the documents are written as Parquet
to the session's shared work folder, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.bpe import read_ranks
from terroir.llm.mixing import mix_sources, sized_documents
from terroir.llm.personal_data import mask_personal_data
from terroir.llm.quality import fit_normal_texts, judge_texts, text_statistics
from terroir.llm.similar_texts import similar_groups
from terroir.llm.tokens import encode_texts
from terroir.operators.materialize import materialize_table, release_shuffles


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``: the id where ids are unique, else a number that is written, so that every read finds the same."""
    release_shuffles(docs.sparkSession)  # of the stage before
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_row", F.col("doc_id"))
    return materialize_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _listed(rows: DataFrame) -> DataFrame:
    """A narrow list of rows to join documents with: as long as the table, so never broadcast, and hashed without sorting the texts."""
    return rows.hint("shuffle_hash")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _with_rows(docs)
    judged = materialize_table(text_statistics(rows.select("_row", "text", "lang", "source")).drop("text"), "text-statistics")
    rejected = judge_texts(judged, fit_normal_texts(judged)).where("not kept").select("_row")
    return rows.join(_listed(rejected), "_row", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; one without an id only if none has any."""
    rows = _with_rows(docs)
    groups = similar_groups(rows, "_row").select(F.col("id").alias("_row"), "component_id")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("_row")
    kept = materialize_table(kept, "kept-rows")
    del groups
    release_shuffles(spark)
    return rows.join(_listed(kept), "_row", "left_semi").select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the personal data in their texts replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source comes near its target size."""
    rows = _with_rows(docs)
    mixed = mix_sources(sized_documents(rows, "_row")).where("copies > 0")
    copies = materialize_table(mixed.select(F.col("id").alias("_row"), F.col("copies").cast("int").alias("_copies")), "document-copies")
    drawn = rows.join(_listed(copies), "_row")
    return drawn.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies")))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``ids``, the packed token ids of their texts, and ``n_tokens`` in place of the texts."""
    vocabulary = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(docs, vocabulary)
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint")).drop("text")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_people),
    ("mixing", mix_to_weights),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
