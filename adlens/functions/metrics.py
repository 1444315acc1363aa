"""Advertising metrics.

CPC is the cost per click, CPM the cost per thousand impressions, CTR the click-through rate in
percent, and ROMI the return on marketing investment (value / spend - 1). Each has an unrounded
variant for downstream calculations and a rounded, formatted variant for display.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base measures used to compute the four KPIs.
KPI_MEASURES = ("spend", "impressions", "clicks", "value")

_LARGEST_BIGINT = 2**63 - 1


def sum_measures(
    measures: Iterable[str] = KPI_MEASURES, naming: str = "total_{}"
) -> list[Column]:
    """Sum each measure, ignoring nulls. The sum is null if there are no non-null values."""
    return [
        F.expr(f"sum({measure}) AS {naming.format(measure)}") for measure in measures
    ]


def sums_or_zero(
    measures: Iterable[str] = KPI_MEASURES, naming: str = "total_{}"
) -> list[Column]:
    """Sum each measure, treating nulls as 0."""
    return [
        F.expr(f"coalesce(sum({measure}), 0) AS {naming.format(measure)}")
        for measure in measures
    ]


def ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return `per * numerator / denominator` as a double, or null if the denominator is 0."""
    return F.expr(f"try_divide({per}D * {numerator}, {denominator})")


def cpc(spend: str, clicks: str) -> Column:
    return ratio(spend, clicks)


def cpm(spend: str, impressions: str) -> Column:
    return ratio(spend, impressions, per=1000)


def ctr(clicks: str, impressions: str) -> Column:
    return ratio(clicks, impressions, per=100)


def romi(value: str, spend: str) -> Column:
    return ratio(value, spend) - 1


def kpi_columns(naming: str = "total_{}") -> dict[str, Column]:
    """Return the four unrounded KPIs. `naming` is the template for the measure column names."""
    spend, impressions, clicks, value = map(naming.format, KPI_MEASURES)
    return {
        "cpc": cpc(spend, clicks),
        "cpm": cpm(spend, impressions),
        "ctr": ctr(clicks, impressions),
        "romi": romi(value, spend),
    }


def truncated_cpc(spend: str = "spend", clicks: str = "clicks") -> Column:
    """Truncate CPC toward zero to whole cents; null for zero clicks, 0 for negative clicks."""
    return F.expr(f"{spend} * int({clicks} > 0) div nullif({clicks}, 0)")


def cpc_cents(spend: str, clicks: str) -> Column:
    return _decimal_ratio(spend, clicks, per=1)


def cpm_cents(spend: str, impressions: str) -> Column:
    return _decimal_ratio(spend, impressions, per=1000)


def ctr_percent(clicks: str, impressions: str) -> Column:
    return _format_percent(clicks, impressions)


def romi_percent(value: str, spend: str) -> Column:
    return _format_percent(f"({value} - {spend})", spend)


def formatted_kpis(naming: str = "{}_total") -> dict[str, Column]:
    """Return the four KPIs to two decimals. `naming` is the template for measure column names."""
    spend, impressions, clicks, value = map(naming.format, KPI_MEASURES)
    return {
        "ctr_percent": ctr_percent(clicks, impressions),
        "cpm_cents": cpm_cents(spend, impressions),
        "cpc_cents": cpc_cents(spend, clicks),
        "romi_percent": romi_percent(value, spend),
    }


def _decimal_ratio(numerator: str, denominator: str, per: int) -> Column:
    ratio_sql = _rounded_ratio_sql(numerator, denominator, per)
    return F.expr(f"CAST(if({denominator} = 0, 0, {ratio_sql}) AS DECIMAL(21, 2))")


def _format_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio like '-7.50%'. A zero denominator gives '0%'; a true zero gives '0.00%'."""
    ratio_sql = _rounded_ratio_sql(numerator, denominator, 100)
    return F.expr(
        f"if({denominator} = 0, '0%', concat(CAST({ratio_sql} AS STRING), '%'))"
    )


def _rounded_ratio_sql(numerator: str, denominator: str, per: int) -> str:
    """Build SQL for `per * numerator / denominator` with exact half-away-from-zero rounding.

    Floating-point error misrounds ties (23 / 160 is exactly 14.375%), and decimal division would
    round twice. Truncating the quotient to three decimal places with integer arithmetic avoids
    both. Decimals are slower, so they are used only where a bigint would overflow.
    """
    factor = per * 1000
    overflow_limit = _LARGEST_BIGINT // factor
    scaled_decimal = f"CAST({numerator} AS DECIMAL(19, 0)) * {factor}"
    thousandths = f"""
        CASE WHEN {numerator} >= -{overflow_limit} AND {numerator} <= {overflow_limit}
             THEN {numerator} * {factor}L div {denominator}
             ELSE CAST(({scaled_decimal} - {scaled_decimal} % {denominator}) / {denominator} AS DECIMAL(26, 0))
        END"""
    return f"round({thousandths} * 0.001, 2)"
