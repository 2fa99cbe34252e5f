"""Column expressions shared by the operators: labels, measurements and time.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside the
JVM and stays within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four measurement columns, in the order the model input uses them.
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# The canonical class labels of the specimens.
KNOWN_LABELS = ("alba", "lutea", "rubra", "nivea")

# White space as Python's str.strip() understands it: Unicode separators
# (which include U+00A0 and U+3000), ASCII control white space, the
# information separators U+001C to U+001F and NEL (U+0085).
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Trim Unicode white space (including the no-break space) from both ends."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+\z", "")


def canonical_label(c: str | Column) -> Column:
    """Species text trimmed of Unicode white space and lower-cased; null stays null."""
    return F.lower(strip_unicode(c))


def is_known_label(label: Column) -> Column:
    return label.isin(*KNOWN_LABELS)


def missing(c: str | Column) -> Column:
    """True for null or NaN."""
    x = col_of(c)
    return x.isNull() | F.isnan(x)


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def is_finite(c: str | Column) -> Column:
    """Non-null, not NaN and not infinite."""
    x = col_of(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def all_clean_measurements(cols=MEASUREMENTS) -> Column:
    """Every measurement finite and strictly positive."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c) & (F.col(c) > 0)
    return cond


def clean_specimen(label: Column, cols=MEASUREMENTS) -> Column:
    """A trainable row: a known label and finite, positive measurements."""
    return is_known_label(label) & all_clean_measurements(cols)


# ---------------------------------------------------------------------------
# Time. All calendar arithmetic is done on epoch microseconds so that results
# are in UTC whatever the session time zone is.

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_hour(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(
        F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("long") * F.lit(_MICROS_PER_HOUR)
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, microseconds kept."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(1_000_000.0)
