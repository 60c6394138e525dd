"""Creation-time handling: stamping, RFC 3339 rendering and parsing.

Stored times are Spark timestamps. Hits render them as RFC 3339 text in UTC
with trailing zero milliseconds dropped, and delete requests and time filters
accept RFC 3339 instants, compared in whole UTC seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant shape: date, `T` or `t`, time, optional fraction, then `Z`,
# `z` or an offset of up to 23:59. The whole text must have it.
INSTANT = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:[Zz]|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))"
)


def _utc_wall(ts: Column) -> Column:
    """Shift a timestamp so that rendering it in the session zone shows UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def format_create_at(ts: Column) -> Column:
    """RFC 3339 UTC text of a stored time: milliseconds with trailing zeros
    removed (no dot when they are all zero), then `Z`."""
    base = F.date_format(_utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return F.concat(F.regexp_replace(base, r"\.?0{1,3}$", ""), F.lit("Z"))


def format_stamp(ts: Column) -> Column:
    """Fixed 24-character stamp `YYYY-MM-DDTHH:MM:SS.mmmZ` in UTC."""
    return F.date_format(_utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def ingest_time() -> Column:
    """One ingest time per query, truncated to the millisecond."""
    return F.date_trunc("millisecond", F.current_timestamp())


def parse_instant(text: Column) -> Column:
    """Timestamp of an RFC 3339 instant, or null when the text has any other
    shape or names an impossible date."""
    pattern = rf"^{INSTANT}\z"
    wall = F.try_to_timestamp(F.concat(F.upper(F.regexp_extract(text, pattern, 1)), F.lit("Z")))
    # Spark's own parser takes offsets up to 18:00 only.
    minutes = F.try_to_number(F.regexp_extract(text, pattern, 3), F.lit("99")) * 60 + F.try_to_number(
        F.regexp_extract(text, pattern, 4), F.lit("99")
    )
    ahead = F.when(F.regexp_extract(text, pattern, 2) == "-", -minutes).otherwise(minutes)
    offset = F.make_dt_interval(F.lit(0), F.lit(0), F.coalesce(ahead, F.lit(0)).cast("int"))
    return F.when(text.rlike(pattern), wall - offset)


def instant_second(text: Column) -> Column:
    """The UTC second an RFC 3339 instant falls in, or null when invalid."""
    return F.date_trunc("second", parse_instant(text))


# Reference SQL (DuckDB) for the rendered creation time of ``kb_docs``.
FORMAT_CREATE_AT_SQL = r"""
SELECT doc_id,
       regexp_replace(strftime(timezone('UTC', create_at), '%Y-%m-%dT%H:%M:%S.%g'), '\.?0{1,3}$', '') || 'Z'
         AS create_at
FROM kb_docs"""
