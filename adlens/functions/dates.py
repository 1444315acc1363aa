"""Date expressions for month truncation, display labels, and month and day partition keys."""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"


def month_start(date_col: str = "ad_date") -> Column:
    return F.trunc(date_col, "month")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def month_label(date_col: str = "ad_date") -> Column:
    """Format the year and English month name, padded to the longest label: '2024 May      '."""
    return F.expr(f"rpad(date_format({date_col}, 'yyyy MMMM'), 14, ' ')")


def month_key(date_col: str = "ad_date") -> Column:
    """Return the month partition key, such as '2024-05', or 'undated' for a null date."""
    return F.expr(f"coalesce(left(CAST({date_col} AS STRING), 7), '{UNDATED}')")


def day_key(date_col: str = "ad_date") -> Column:
    """Return the day partition key, such as '2024-05-17', or 'undated' for a null date."""
    return F.expr(f"coalesce(CAST({date_col} AS STRING), '{UNDATED}')")


def day_keys_to_month_keys(keys: Iterable[str]) -> list[str]:
    """Return the sorted, distinct month keys for the given day keys."""
    return sorted({key if key == UNDATED else key[:7] for key in keys})


def in_days(keys: Collection[str], date_col: str = "ad_date") -> Column:
    """Build a filter on the given day keys that supports Parquet predicate pushdown."""
    date_literals = ", ".join(f"DATE '{key}'" for key in keys if key != UNDATED)
    predicate = (
        f"{date_col} IS NOT NULL AND {date_col} IN ({date_literals})"
        if date_literals
        else "false"
    )
    return F.expr(
        f"{date_col} IS NULL OR {predicate}" if UNDATED in keys else predicate
    )


def in_months(keys: Iterable[str], date_col: str = "ad_date") -> Column:
    """Build a filter on the given month keys, using date ranges for Parquet predicate pushdown."""
    return F.expr(" OR ".join(_in_month(key, date_col) for key in keys) or "false")


def _in_month(key: str, date_col: str) -> str:
    if key == UNDATED:
        return f"{date_col} IS NULL"
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", key):
        raise ValueError(
            f"Expected a month such as '2024-05', or '{UNDATED}'; got {key!r}"
        )
    return (
        f"({date_col} >= DATE '{key}-01' AND {date_col} <= last_day(DATE '{key}-01'))"
    )
