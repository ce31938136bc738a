"""Column expressions shared by the jobs. All are built-in Spark functions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters and marks folded when building a geocoder query string,
# with the plain character each becomes; every other character is kept.
PLACE_FOLD = [
    ("é", "e"), ("ê", "e"), ("è", "e"), ("ë", "e"),
    ("ù", "u"), ("ú", "u"), ("ü", "u"), ("û", "u"),
    ("ä", "a"), ("â", "a"), ("á", "a"), ("ã", "a"), ("à", "a"),
    ("ï", "i"), ("í", "i"), ("ì", "i"), ("î", "i"), ("ı", "i"),
    ("ô", "o"), ("ö", "o"), ("ó", "o"), ("ò", "o"),
    ("ç", "c"), ("č", "c"),
    ("š", "s"), ("ș", "s"),
    ("ñ", "n"),
    ("ğ", "g"),
    ("É", "E"),
    ("Ö", "O"),
    ("Ž", "Z"),
    ("Š", "S"),
    ("’", "'"),
    (" ", "+"),
]
PLACE_FOLD_FROM = "".join(a for a, _ in PLACE_FOLD)
PLACE_FOLD_TO = "".join(b for _, b in PLACE_FOLD)

# Text that opens the result list in a stored geocoder page, and the field
# prefixes of a result's coordinates.
RESULTS_MARKER = "search_results"
LON_PREFIX = '"lon": "'
LAT_PREFIX = '"lat": "'


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number as exports write it: 88, 88.5, 1e2; not NaN, Infinity, 88d or 0x1p3.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column) -> Column:
    """Text as a double; null if it isn't a decimal number that a double can hold."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def conform_points(text: str | Column) -> Column:
    """Score text as an integer, truncated toward zero; null if not a number."""
    return number(col(text)).try_cast("int")


def conform_price(text: str | Column) -> Column:
    """Price text as a double; null if not a number (empty, ``N/A``, ``$15``)."""
    return number(col(text))


def round2(c: str | Column) -> Column:
    """Round a double half up at two decimals to ``decimal(10,2)``.

    Spark converts a double to decimal from its shortest decimal text, so
    1.005 becomes 1.01. Values that do not fit become null.
    """
    return col(c).try_cast("decimal(10,2)")


def region_label(*levels: str | Column) -> Column:
    """Non-null levels joined with ``-``. A label only: it can repeat."""
    return F.concat_ws("-", *[col(c) for c in levels])


def fold_place(c: str | Column) -> Column:
    """Fold accents to ASCII and spaces to ``+`` with the fixed map."""
    return F.translate(col(c), PLACE_FOLD_FROM, PLACE_FOLD_TO)


def place_key(
    country: str | Column = "country",
    province: str | Column = "province",
    region_1: str | Column = "region_1",
    region_2: str | Column = "region_2",
) -> Column:
    """Geocoder query string of a region.

    The most specific non-null of region_2, region_1 and province, then ``,``
    and the country; the country alone when all three are null; the empty
    string when the country is null. Folded by :func:`fold_place`.
    """
    specific = F.coalesce(col(region_2), col(region_1), col(province))
    raw = F.when(col(country).isNull(), F.lit("")).otherwise(
        F.concat_ws(",", specific, col(country))
    )
    return fold_place(raw)


def _field_after_marker(body: Column, prefix: str) -> tuple[Column, Column]:
    """Whether ``prefix`` occurs after the results marker, and its quoted text."""
    marker_at = F.instr(body, RESULTS_MARKER)
    after = F.when(marker_at > 0, body.substr(marker_at, F.lit(2**31 - 1)))
    field_at = F.instr(after, prefix)
    text = F.substring_index(after.substr(field_at + F.lit(len(prefix)), F.lit(2**31 - 1)), '"', 1)
    return F.coalesce(field_at > 0, F.lit(False)), text


def extract_coordinates(body: str | Column) -> tuple[Column, Column]:
    """(lat, lon) of the first result in a stored geocoder page.

    Each is the quoted text after the first ``"lat": "`` (``"lon": "``)
    following the first ``search_results``, read as a double. Both are null
    when the page is null, has no marker, or has no longitude after it.
    """
    b = col(body)
    has_lon, lon_text = _field_after_marker(b, LON_PREFIX)
    has_lat, lat_text = _field_after_marker(b, LAT_PREFIX)
    lat = F.when(has_lon & has_lat, number(lat_text))
    lon = F.when(has_lon, number(lon_text))
    return lat, lon


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def annual_total(radiation_avg: str | Column) -> Column:
    """The exact twelve-month total behind an annual mean radiation.

    An annual mean is a total of twelve two-decimal readings divided by 12,
    so twelve times the mean, rounded to two decimals, recovers the total
    exactly as a decimal.
    """
    return F.round(col(radiation_avg) * F.lit(12.0), 2).cast("decimal(18,2)")


def mean_radiation(radiation_avg: str | Column = "radiation_avg") -> Column:
    """Aggregate: the mean of annual mean radiations, computed exactly.

    The exact decimal totals are summed and divided once, so the result does
    not depend on the order rows are added in, and a mean that sits on a
    rounding tie (such as 13.255) stays on it. Null when no value is present.
    """
    total = annual_total(radiation_avg)
    return F.try_divide(F.sum(total).cast("double"), F.lit(12.0) * F.count(total))
