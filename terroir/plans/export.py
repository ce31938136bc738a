"""Exporting clean reviews as CSV that reads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from terroir.sources.csv import csv_scan, csv_sink
from terroir.sources.schemas import CLEAN_REVIEWS, REVIEW_COLUMNS


def export_reviews_csv(clean: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``clean`` as a headed CSV folder at ``path`` (replacing earlier
    contents) and return the folder read back with the review schema."""
    csv_sink(clean.select(*REVIEW_COLUMNS), path, single_file=single_file)
    return csv_scan(clean.sparkSession, path, schema=CLEAN_REVIEWS)
