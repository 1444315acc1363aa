"""Change data capture (CDC) between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import join_on


def join_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its values in `before` and `after` structs."""
    value_struct = F.struct(*(name for name in after.columns if name not in keys))
    unioned_df = before.select(*keys, value_struct.alias("before")).unionByName(
        after.select(*keys, value_struct.alias("after")), allowMissingColumns=True
    )
    return unioned_df.groupBy(*keys).agg(
        *(F.max(side).alias(side) for side in ("before", "after"))
    )


def capture_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return the rows whose `before` and `after` structs differ, with a `change_type` column.

    The change type is 'insert', 'delete' or 'update'. A null struct means that the row is absent
    from that snapshot.
    """
    change_type = (
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("after"), "delete")
        .otherwise("update")
    )
    return snapshots_df.filter("NOT before <=> after").withColumn(
        "change_type", change_type
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes in `changes_df` to `target_df`.

    `changes_df` must contain every target column. Key matching is null-safe, and the operation is
    idempotent.
    """
    unchanged_df = join_on(
        target_df, changes_df.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unchanged_df.union(
        changes_df.filter("change_type != 'delete'").select(*target_df.columns)
    )
