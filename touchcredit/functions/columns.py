"""Column expressions for channel and campaign spelling, conversions and money.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interaction labels, matched exactly and case-sensitively.
CONVERSION_LABEL = "conversion"
CLICK_LABEL = "click"

# The channel that last-non-direct attribution skips.
DIRECT_CHANNEL = "direct"
# Channel given to touches whose source is missing.
UNKNOWN_CHANNEL = "(unknown)"

# Special states of the Markov journey graph.
START_STATE = "(start)"
CONVERSION_STATE = "(conversion)"
NULL_STATE = "(null)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_source_column(source: Column | str) -> Column:
    """Source lower-cased with Unicode rules; spaces and all other characters kept."""
    return F.lower(_col(source))


def standard_channel(source: Column | str) -> Column:
    """Channel of a touch: lower-cased source, with a missing source as '(unknown)'.

    'Facebook' and 'FACEBOOK' become one channel; 'tiktok ' (trailing space)
    stays a channel of its own.
    """
    return F.coalesce(lower_source_column(source), F.lit(UNKNOWN_CHANNEL))


def standard_campaign(campaign: Column | str) -> Column:
    """Campaign key: lower-cased, each ordinary space (U+0020) turned into '_'.

    Nothing is trimmed and other white space (such as U+00A0) is kept, so
    'Spring Promo' and 'spring_promo' meet while ' spring promo' does not.
    NULL stays NULL.
    """
    return F.replace(F.lower(_col(campaign)), F.lit(" "), F.lit("_"))


def money_value(value: Column | str) -> Column:
    """A monetary value with NULL and NaN read as 0."""
    v = _col(value)
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def is_conversion(interaction: Column | str) -> Column:
    """True exactly when the interaction equals 'conversion'; never NULL.

    Written as two plain predicates, so a filter on it reaches the Parquet
    scan as ``IsNotNull`` and ``EqualTo``.
    """
    c = _col(interaction)
    return c.isNotNull() & (c == F.lit(CONVERSION_LABEL))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from start to end in whole minutes, fractions dropped.

    Times without a zone are subtracted as they are, so the session's time zone and its
    clock changes don't matter.
    """
    return (_col(end) - _col(start)).cast("interval minute").cast("bigint")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from start to end in microseconds, whatever the session's time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")
