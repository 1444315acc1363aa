"""Test alert timing, late data handling and state size for the unmatched-days stream."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from adlens.streaming.unmatched import UnmatchedDays
from tests.support import (
    assert_matches_statement,
    configured,
    append_to_tables,
    collect_rows,
    stopped_at,
    write_tables,
)


@pytest.fixture(autouse=True)
def clocks_change_on_day_9(spark):
    timezone_conf = {"spark.sql.session.timeZone": "America/Chicago"}
    with configured(spark, timezone_conf | {"spark.sql.shuffle.partitions": "2"}):
        yield


def day(number: int) -> date:
    return date(2024, 3, 1) + timedelta(number)


def spent(name: str, number: int, spend: int = 10) -> dict:
    return {"campaign_name": name, "ad_date": day(number), "spend": spend}


def sold(name: str, number: int, sales: int = 7) -> dict:
    return {
        "entry_id": 0,
        "campaign_name": name,
        "sale_date": day(number),
        "sales": sales,
    }


def test_alerts_wait_for_both_streams_and_late_rows_are_quarantined(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    report = UnmatchedDays(spark, tmp_path)

    def ingest_and_collect(**new_rows: list) -> list[tuple]:
        return sorted(
            collect_rows(report.catch_up(append_to_tables(source, **new_rows)))
        )

    spend_rows = [
        spent(name, 0) for name in ("just in time", "slow", "slow", "refunded")
    ]
    spend_rows += [spent("far ahead", 500), spent("before 1970", -20_000)]
    sales_rows = [sold("just in time", 13), sold("slow", 14), sold("latest", 42)]
    sales_rows += [
        sold("refunded", 1),
        sold("refunded", 1, -7),
        sold("unadvertised", 12),
    ]
    first_alert = ("sales", "unadvertised", day(12), 7)
    assert ingest_and_collect(google=spend_rows, sales=sales_rows) == [first_alert]

    sales_rows = [
        sold("slow", 13),
        sold("slow", 13),
        sold("slow", 14, 1),
        sold("latest", 44),
    ]
    assert ingest_and_collect(sales=sales_rows) == [
        ("sales", "slow", day(14), 8),
        first_alert,
        ("spend", "refunded", day(0), 10),
        ("spend", "slow", day(0), 20),
    ]
    assert sorted(collect_rows(report.late_days())) == [
        ("sales", "slow", day(13), 2, 14),
        ("spend", "before 1970", day(-20_000), 1, 10),
    ]


def test_restarted_stream_matches_batch_join_with_bounded_state(spark, tmp_path):
    rng = random.Random(1)
    campaigns = [f"campaign {n}" for n in range(40)]
    source = write_tables(tmp_path / "in")
    report = UnmatchedDays(spark, tmp_path)
    state_sizes = []
    for chunk_idx, failure_point in enumerate(["clock/", "late_days/", "table/"]):
        # Each chunk starts at the earliest day still within the previous chunk's watermark.
        first_day, last_day = 200 * chunk_idx - 28, 200 * (chunk_idx + 1)

        def generate_rows(make_row) -> list[dict]:
            days = [
                first_day,
                last_day,
                *rng.choices(range(first_day, last_day), k=500),
            ]
            return [
                make_row(rng.choice(campaigns), n, rng.randrange(-2, 9)) for n in days
            ]

        append_to_tables(source, google=generate_rows(spent), sales=generate_rows(sold))
        with stopped_at(failure_point, after=True), pytest.raises(
            StreamingQueryException
        ):
            report.catch_up(source)
        query = report.start(source)
        query.awaitTermination()
        assert_matches_statement(report.read(), "stream_unmatched_days", source)
        operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        assert sum(op.numRowsDroppedByWatermark for op in operators) == 0
        state_sizes.append(count_state_rows(spark, str(report.folder / "checkpoint")))
    assert report.late_days().isEmpty() and report.read().count() > 500
    assert 0 < min(state_sizes) and max(state_sizes) < 220


def test_backlog_sends_only_boundary_rows_and_alerts_to_stateful_operators(
    spark, tmp_path
):
    source = write_tables(tmp_path / "in")
    report = UnmatchedDays(spark, tmp_path)
    # Isolated pairs just inside or outside the join window, near both ends of the date range
    # that a batch can finalize.
    boundary_days = [*range(255, 275), *range(283, 316)]
    pairs = [(f"{n} + {gap}", n, n + gap) for n in boundary_days for gap in (0, 13, 14)]
    for days in (range(300), range(300, 600)):
        spend_rows = [spent("steady", n) for n in days]
        spend_rows += [spent(name, n) for name, n, _ in pairs if n in days]
        sales_rows = [sold("steady", n) for n in days]
        sales_rows += [sold(name, n) for name, _, n in pairs if n in days]
        alerts_df = report.catch_up(
            append_to_tables(source, google=spend_rows, sales=sales_rows)
        )
        assert_matches_statement(alerts_df, "stream_unmatched_days", source)
    staged_df = spark.read.parquet(
        *(str(path) for path in tmp_path.glob("*/cleaned/batch-*"))
    )
    assert alerts_df.count() == 2 * len(boundary_days)
    assert staged_df.filter("campaign_name = 'steady'").count() < 200


def count_state_rows(spark, checkpoint_path: str) -> int:
    metadata_df = spark.read.format("state-metadata").load(checkpoint_path)
    n_rows = 0
    for operator_id, operator_name in set(
        collect_rows(metadata_df, "operatorId", "operatorName")
    ):
        for side in ("left", "right") if "Join" in operator_name else ("none",):
            reader = spark.read.format("statestore").options(
                operatorId=operator_id, joinSide=side
            )
            n_rows += reader.load(checkpoint_path).count()
    return n_rows
