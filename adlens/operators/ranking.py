"""ROMI ranking, top-N per group, and distributed window operations over a global sort order."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.sources.scratch import materialize

# A campaign counts as large when its spend, in cents, is strictly above this threshold.
LARGE_CAMPAIGN_MIN_SPEND = 500_000


def filter_large_campaigns(totals_df: DataFrame, min_spend: int) -> DataFrame:
    """Keep rows whose `total_spend` exceeds `min_spend` and add a `romi` column."""
    large_campaigns_df = totals_df.filter(F.col("total_spend") > min_spend)
    return large_campaigns_df.withColumn(
        "romi", metrics.romi("total_value", "total_spend")
    )


def romi_sort_keys(
    romi_col: str, name_col: str, nulls_win: bool = True
) -> list[Column]:
    """Return ascending sort keys that order by highest ROMI, then by name with nulls last.

    A null ROMI, caused by no spend or no value, sorts first if `nulls_win` is true and last
    otherwise.
    """
    keys = [
        f"{romi_col} IS NOT NULL" if nulls_win else f"{romi_col} IS NULL",
        f"-{romi_col}",
    ]
    return [F.expr(key) for key in (*keys, f"{name_col} IS NULL", name_col)]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with the row number in `place`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in
    every task before the shuffle, so a skewed group is never shuffled in full to one partition.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"place <= {limit:d}").withColumn(
        "place", F.expr("bigint(place)")
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], sum_exprs: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int | float]]:
    """Add global running sums ordered by `order_by`; return the result and the grand totals.

    `sum_exprs` maps each output column to the SQL expression to sum; summing '1' gives row
    numbers. An unpartitioned window would sort all rows in one task. Instead, the rows are
    range-partitioned and summed within each partition, and one subtotal row per partition is
    collected to the driver to compute each partition's starting offset.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums = {
        name: F.expr(f"sum(coalesce({expr}, 0))") for name, expr in sum_exprs.items()
    }
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    subtotals = {row["_range"]: row for row in subtotals_df.collect()}
    partition_ids = range(max(subtotals, default=0) + 1)
    offsets = {
        name: [
            0,
            *accumulate(
                subtotals[n][name] if n in subtotals else 0 for n in partition_ids
            ),
        ]
        for name in sums
    }

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_df = partitioned_df.repartitionById(
        len(partition_ids), "_range"
    ).withColumns(
        {
            name: F.get(F.lit(offsets[name]), "_range")
            + sums[name].over(running_window)
            for name in sums
        }
    )
    return running_df.drop("_range"), {name: offsets[name][-1] for name in sums}


def with_next_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `next`, a struct of the `order_by` columns of the next row globally (null for the last).

    A window partitioned by key would sort all rows of a skewed key in one task. Instead, the rows
    are range-partitioned, and each partition's last row is linked to the next one's first row.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sort_key = F.struct(*order_by)
    # One row per partition, regardless of table size.
    first_rows_df = partitioned_df.groupBy("_range").agg(
        F.min(sort_key).alias("_first")
    )
    boundaries_df = first_rows_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("firsts")
    ).selectExpr(
        "inline(transform(firsts, (one, n) -> (one._range, get(firsts, n + 1)._first AS _onward)))"
    )
    next_in_partition = F.lead(sort_key).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    joined_df = partitioned_df.withColumn("next", next_in_partition).join(
        F.broadcast(boundaries_df), "_range"
    )
    return joined_df.withColumn("next", F.coalesce("next", "_onward")).drop(
        "_range", "_onward"
    )
