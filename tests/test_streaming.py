"""Tests for streaming queries with incremental input and injected failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adlens import streaming
from adlens.operators import feeds
from adlens.sources.tables import (
    ADSETS,
    CAMPAIGNS,
    FACEBOOK,
    GOOGLE,
    AdTables,
    read_tables,
)
from adlens.streaming.alerts import SpendAlerts
from adlens.streaming.deliveries import ExportIngestion
from adlens.streaming.live import StreamingReport
from adlens.streaming.totals import DailySourceTotals, TopCampaigns
from tests import samples
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_statement,
    configured,
    append_to_tables,
    create_df,
    collect_rows,
    stopped_at,
    write_tables,
)


def make_input_batches(n_batches: int) -> list[dict]:
    """Split the edge-case tables round-robin, with the full lookup tables in the first batch."""
    tables = samples.make_edge_case_tables()
    lookups = {key: tables.pop(key) for key in ("campaigns", "adsets")}
    batches = [
        {key: rows[start::n_batches] for key, rows in tables.items()}
        for start in range(n_batches)
    ]
    return [batches[0] | lookups, *batches[1:]]


def test_export_ingestion_populates_all_three_tables_after_restart(
    spark, awkward, tmp_path
):
    for batch in make_input_batches(3):
        source = append_to_tables(tmp_path / "in", **batch)
    ingestion = ExportIngestion(spark, tmp_path / "out", files_per_batch=1)
    with stopped_at("rejected_lines/versions/0000000002"), pytest.raises(
        StreamingQueryException
    ):
        ingestion.catch_up(source)
    assert_matches_statement(
        ingestion.catch_up(source), "stream_export_intake", awkward
    )
    assert_matches_statement(ingestion.loaded.read(), "load_google_export", awkward)
    assert ingestion.rejected.read().count() == len(samples.MALFORMED_LINES)


def test_recent_batches_are_compacted_without_rewriting_old_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StreamingReport, "merge_every", 3)
    totals = DailySourceTotals(spark, tmp_path)
    folders = []
    for batch_id in range(10):
        row = (date(2024, 5, 1 + batch_id % 4), "Fb Ads", batch_id)
        totals.store(
            create_df(spark, [row], "ad_date date, media_sourse string, n bigint"),
            batch_id,
        )
        folders.append(totals.table.folders())
    assert list(map(len, folders)) == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2]
    assert folders[8][0] == folders[3][0]
    assert sorted(collect_rows(totals.read(), "n")) == [(6,), (7,), (8,), (9,)]


def test_stream_join_spreads_key_that_becomes_hot_after_empty_start(spark, tmp_path):
    source = append_to_tables(tmp_path, campaigns=[("c", "C")], adsets=[("a", "A")])
    (tmp_path / f"{FACEBOOK.name}.parquet").mkdir()
    rows_per_task = []

    def record_task_counts(batch_df, batch_id):
        rows_per_task.extend(collect_rows(batch_df.groupBy("task").count(), "count"))

    with configured(spark, LARGE_DATA_SETTINGS):
        lookups = read_tables(spark, source, CAMPAIGNS, ADSETS)
        joined_df = feeds.join_names(
            AdTables(FACEBOOK.read_stream(spark, source, 1), None, *lookups)
        )
        writer = joined_df.withColumn(
            "task", F.spark_partition_id()
        ).writeStream.foreachBatch(record_task_counts)
        append_to_tables(source, facebook=[(None, "c", "a")] * 2000)
        writer.trigger(availableNow=True).start().awaitTermination()
    assert len(rows_per_task) > 2 and max(rows_per_task) < (1200,)


def test_late_rows_update_alert_and_refunds_retract_it(spark, tmp_path):
    alerts = SpendAlerts(spark, tmp_path / "out")

    def ingest_and_get_alerts(day: int, spend: int) -> list[tuple]:
        row = {"campaign_id": "c", "ad_date": date(2024, 5, day), "spend": spend}
        alert_rows = alerts.catch_up(
            append_to_tables(tmp_path / "in", facebook=[row])
        ).collect()
        return [
            (a.first_date.day, a.crossed_on.day, a.spend_at_crossing)
            for a in alert_rows
        ]

    assert ingest_and_get_alerts(10, 500_000) == []
    assert ingest_and_get_alerts(20, 1) == [(10, 20, 500_001)]
    assert ingest_and_get_alerts(5, 7) == [(5, 10, 500_007)]
    assert ingest_and_get_alerts(6, -8) == []


def test_running_stream_drops_and_restores_top_campaign(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    query = TopCampaigns(spark, tmp_path / "out").start(
        source, every="100 milliseconds"
    )
    try:
        for spend, expected in (
            (600_000, [("c",)]),
            (-200_000, []),
            (200_000, [("c",)]),
        ):
            append_to_tables(source, facebook=[{"campaign_id": "c", "spend": spend}])
            query.processAllAvailable()
            assert (
                collect_rows(
                    TopCampaigns(spark, tmp_path / "out").read(), "campaign_id"
                )
                == expected
            )
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
    finally:
        query.stop()


def test_report_is_empty_until_first_file_arrives(spark, tmp_path):
    for table in ("facebook_ads_basic_daily", "google_ads_basic_daily"):
        (tmp_path / f"{table}.parquet").mkdir()
    totals = DailySourceTotals(spark, tmp_path / "out")
    assert collect_rows(totals.catch_up(tmp_path), "total_spend") == []
    append_to_tables(tmp_path, google=[{"spend": 5}])
    assert collect_rows(totals.catch_up(tmp_path), "total_spend") == [(5,)]
    assert collect_rows(totals.catch_up(tmp_path), "total_spend") == [(5,)]


def test_reads_date_partitioned_feeds_with_narrower_types(spark, awkward, tmp_path):
    for table in (FACEBOOK, GOOGLE):
        df = table.read(spark, awkward)
        narrowed_df = df.withColumn("spend", df.spend.cast("decimal(12, 0)"))
        narrowed_df.write.partitionBy("ad_date").parquet(table.path(tmp_path))
    totals_df = DailySourceTotals(spark, files_per_batch=20).catch_up(tmp_path)
    assert_matches_statement(totals_df, "daily_source_totals", awkward)
