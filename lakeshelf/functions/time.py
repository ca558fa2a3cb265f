"""Epoch-second arithmetic that does not depend on the session time zone.

Day and month buckets are computed from epoch seconds directly, so a job
gives UTC days whatever ``spark.sql.session.timeZone`` the caller's session
uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(seconds))


def utc_day_start(seconds: Column | str) -> Column:
    """TIMESTAMP of the UTC midnight of the day holding ``seconds``."""
    s = _col(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_DAY)))


def utc_date(seconds: Column | str) -> Column:
    """DATE of the UTC day holding ``seconds``."""
    s = _col(seconds)
    return F.date_from_unix_date(F.floor(s / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month(seconds: Column | str) -> Column:
    """DATE of the first day of the UTC month holding ``seconds``."""
    return F.trunc(utc_date(seconds), "month")


def utc_day_start_of(ts: Column | str) -> Column:
    """TIMESTAMP of the UTC midnight of the day holding TIMESTAMP ``ts``."""
    return utc_day_start(F.unix_seconds(_col(ts)))
