"""Picking rows by calendar day so that scans skip files of other days.

Days are UTC and counted from 1970-01-01. Conditions compare the timestamp
with constants, which Parquet scans check against the statistics of each row
group before reading it.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.columns import utc_day

SECONDS_PER_DAY = 86_400

# Stretches of applied days that a scan for new days leaves out; shorter ones are read and dropped.
SKIPPED_STRETCHES = 32


def _day_start(day: int) -> Column:
    return F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))


def stretches(days: Collection[int], others: Collection[int] | None = None) -> list[tuple[int, int]]:
    """``days`` as (first, last) stretches. A stretch may run over missing
    days unless one of ``others`` is among them; without ``others``, over none."""
    found: list[tuple[int, int]] = []
    marked = [(d, True) for d in days] + [(d, False) for d in others or ()]
    open_ended = False
    for day, wanted in sorted(marked):
        if not wanted:
            open_ended = False
        elif found and (open_ended if others is not None else day == found[-1][1] + 1):
            found[-1] = (found[-1][0], day)
        else:
            found.append((day, day))
            open_ended = True
    return found


def new_days(rows: DataFrame, time: str, applied: Collection[int]) -> list[int]:
    """Days of ``rows`` that are not in ``applied``, in order: one number per
    calendar day. Rows without a time belong to no day."""
    longest = sorted(stretches(applied), key=lambda s: s[0] - s[1])[:SKIPPED_STRETCHES]
    for first, last in longest:
        rows = rows.where((F.col(time) < _day_start(first)) | (F.col(time) >= _day_start(last + 1)))
    days = rows.where(F.col(time).isNotNull()).select(F.unix_date(utc_day(time)).alias("day")).distinct()
    return sorted({r.day for r in days.collect()} - set(applied))


def rows_of_days(rows: DataFrame, time: str, days: Collection[int], applied: Collection[int]) -> DataFrame:
    """The rows of ``days``, which are new days with no other new day between them."""
    ranges = stretches(days, applied)
    inside = [(F.col(time) >= _day_start(first)) & (F.col(time) < _day_start(last + 1)) for first, last in ranges]
    return rows.where(reduce(lambda a, b: a | b, inside, F.lit(False)))
