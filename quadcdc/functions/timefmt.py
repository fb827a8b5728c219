"""Formatting of transaction times as xsd:dateTime literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lexical form of an xsd:dateTimeStamp: date, time, optional fraction, zone.
DATETIME_STAMP = r"^-?[0-9]{4,}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def utc_wall_clock(ts: Column) -> Column:
    """The instant shifted so that rendering it in the session's time zone shows UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def instant_literal(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, then ``.ffffff`` only when the microseconds are not 0, then ``Z`` (UTC).

    Rendered in UTC whatever the session's time zone.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


def parse_instant(text: Column) -> Column:
    """An xsd:dateTimeStamp lexical form as a timestamp; null when it is not a valid instant."""
    return F.when(text.rlike(DATETIME_STAMP), F.try_to_timestamp(text))
