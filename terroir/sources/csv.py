"""CSV scan and sink with the options that make multi-line text round-trip.

Quotes are escaped by doubling (RFC 4180), quoted fields may span lines, and
leading or trailing spaces are kept. A null is written as an empty unquoted
field and an empty string as ``""``. On reading, the CSV parser hands an
empty unquoted field over as the ``nullValue`` text, and Spark turns any
field equal to that text into null. The marker is a single U+0000. The writer
adds one more to texts made of nothing but that character and the reader takes
it away again, so no text is ever taken for null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from terroir.sources.schemas import RADIATION_STATIONS

# Stands for an empty unquoted field while parsing; never written alone.
_UNQUOTED_EMPTY = "\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _change_markers(df: DataFrame, shortest: int, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to texts of ``shortest`` or more markers and nothing else."""

    def changed(name: str) -> Column:
        text = F.col(f"`{name}`")
        only_markers = text.startswith(_UNQUOTED_EMPTY * shortest) & (F.translate(text, _UNQUOTED_EMPTY, "") == "")
        return F.when(only_markers, change(text)).otherwise(text).alias(name)

    return df.select(*[changed(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema])


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``schema`` the types are declared; without it they are inferred,
    which costs an extra pass over the data.
    """
    reader = spark.read.options(**_COMMON).option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return _change_markers(reader.csv(path), 2, lambda text: F.substring(text, 2, 2**31 - 1))


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headed CSV folder, replacing earlier contents.

    Tasks write in parallel; ``single_file`` funnels the rows through one
    task to produce one data file, which only suits small outputs.
    """
    marked = _change_markers(df, 1, lambda text: F.concat(text, F.lit(_UNQUOTED_EMPTY)))
    out = marked.coalesce(1) if single_file else marked
    (
        out.write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def station_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read every per-country station CSV delivery in ``folder`` as one table.

    Each file has a header row followed by country code, place, latitude,
    longitude and twelve monthly radiation values; columns are taken by
    position with the station schema, and ``source_file`` is the name of the
    file each row came from.
    """
    fields = [f for f in RADIATION_STATIONS.fields if f.name != "source_file"]
    schema = StructType(fields)
    rows = (
        spark.read.options(**_COMMON)
        .option("enforceSchema", "true")
        .option("pathGlobFilter", "*.csv")
        .schema(schema)
        .csv(folder)
    )
    return rows.select(*[f.name for f in fields], F.col("_metadata.file_name").alias("source_file"))
