"""Alerts for campaigns whose cumulative spend exceeds a threshold."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adlens.operators.ranking import LARGE_CAMPAIGN_MIN_SPEND
from adlens.sources.scratch import OutputPath
from adlens.sources.tables import FACEBOOK, Source
from adlens.streaming.live import LastWriteWinsReport

_ALERT_COLUMNS = {
    "campaign_id": "string",
    "raised": "boolean",
    "first_day": "int",
    "crossing_day": "int",
    "spent": "bigint",
}


def stream_spend_threshold_alerts(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Update and return the stored alerts, one per Facebook campaign over the spend threshold.

    `crossed_on` is the first date on which cumulative spend exceeded the threshold. Late-arriving
    rows can change that date, and late refunds can retract the alert.
    """
    return SpendAlerts(spark, output).catch_up(source)


class SpendAlerts(LastWriteWinsReport):
    """Keeps each campaign's daily spend as state. Each micro-batch writes only changed alerts."""

    name = "live_spend_alerts"
    keys = ("campaign_id",)
    state_grows = True
    threshold = LARGE_CAMPAIGN_MIN_SPEND

    def changes(self, source: Source) -> DataFrame:
        spend_df = (
            self.arriving(FACEBOOK, source)
            .where("campaign_id IS NOT NULL AND ad_date IS NOT NULL")
            .selectExpr(
                "campaign_id",
                "unix_date(ad_date) AS day",
                "coalesce(spend, 0) AS spend",
            )
        )
        alerts_df = (
            spend_df.mapInArrow(
                _make_daily_aggregator(), "campaign_id string, day int, spend bigint"
            )
            .groupBy("campaign_id")
            .applyInPandasWithState(
                _make_alert_tracker(self.threshold),
                ", ".join(
                    f"{name} {data_type}" for name, data_type in _ALERT_COLUMNS.items()
                ),
                "days array<int>, spend array<bigint>",
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )
        return alerts_df.selectExpr(
            "campaign_id",
            "raised",
            "date_from_unix_date(first_day) AS first_date",
            "date_from_unix_date(crossing_day) AS crossed_on",
            "spent AS spend_at_crossing",
        )

    def read(self) -> DataFrame:
        return super().read().where("raised").drop("raised")


def _make_daily_aggregator() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a map-side aggregator that sums spend per campaign and day to reduce shuffle skew.

    Spark does not allow a `groupBy` aggregation before a custom stateful operator. Like
    `_make_alert_tracker`, this returns a nested function because those are pickled by value, so
    the package does not need to be installed on executors.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def sum_daily_spend(table: pa.Table) -> pa.Table:
            grouped = table.group_by(["campaign_id", "day"], use_threads=False)
            return grouped.aggregate([("spend", "sum")]).rename_columns(
                {"spend_sum": "spend"}
            )

        partial_sums, n_rows = [], 0
        for batch in batches:
            partial_sums.append(sum_daily_spend(pa.Table.from_batches([batch])))
            n_rows += partial_sums[-1].num_rows
            if n_rows >= 1_000_000:
                yield from sum_daily_spend(pa.concat_tables(partial_sums)).to_batches()
                partial_sums, n_rows = [], 0
        if partial_sums:
            yield from sum_daily_spend(pa.concat_tables(partial_sums)).to_batches()

    return aggregate_partition


def _make_alert_tracker(threshold: int) -> Callable[..., Iterator[pd.DataFrame]]:
    columns = list(_ALERT_COLUMNS)

    def compute_alert(
        days: np.ndarray, spend: np.ndarray
    ) -> tuple[bool, int, int, int]:
        cumulative_spend = spend.cumsum()
        exceeded_indices = np.flatnonzero(cumulative_spend > threshold)
        if not exceeded_indices.size:
            return False, 0, 0, 0
        return (
            True,
            days[0],
            days[exceeded_indices[0]],
            cumulative_spend[exceeded_indices[0]],
        )

    def update_state(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        days, spend = np.array(state.getOption or ([], []), dtype=np.int64)
        previous_alert = compute_alert(days, spend)
        for batch in batches:
            days, day_indices = np.unique(
                np.append(days, batch["day"]), return_inverse=True
            )
            amounts = np.append(spend, batch["spend"])
            spend = np.zeros(len(days), np.int64)
            np.add.at(spend, day_indices, amounts)
        state.update((days.tolist(), spend.tolist()))
        if (current_alert := compute_alert(days, spend)) != previous_alert:
            yield pd.DataFrame([(*key, *current_alert)], columns=columns)

    return update_state
