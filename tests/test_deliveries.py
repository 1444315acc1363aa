"""Tests for the delivery job, row history and sales reconciliation, using hand-computed cases."""

import shutil
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from adlens import SchemaError, jobs
from adlens.jobs.deliveries import report_changes
from adlens.jobs.history import feed_as_of
from adlens.operators.ranking import with_next_row
from adlens.plans import quality
from adlens.sources import exports
from adlens.sources.locations import Location
from adlens.sources.stored import StoredTable
from adlens.sources.tables import (
    ALL_TABLES,
    EXPORT_LINES,
    FACEBOOK,
    GOOGLE,
    RESTATEMENTS,
    SALES,
)
from tests import samples
from tests.support import (
    LARGE_DATA_SETTINGS,
    SimulatedCrash,
    assert_matches_statement,
    configured,
    append_to_tables,
    collect_rows,
    stopped_at,
    write_tables,
)

MAY_1 = date(2024, 5, 1)
MAY_2 = date(2024, 5, 2)
JUNE_1 = date(2024, 6, 1)
NAME_TABLES = {"campaigns": [("c", "C")], "adsets": [("a", "A")]}
DELIVERY_TABLES = (
    "rejected_export_lines",
    "corrected_google",
    "corrected_facebook",
    "corrected_utm_kpis",
    "utm_kpis_changes",
)


def issue_timestamp(day: int) -> datetime:
    return datetime(2024, 6, day, tzinfo=UTC)


def make_row(
    tag: str, spend: int, day: date | None = MAY_1, value: int | None = None
) -> dict:
    ids = {"ad_date": day, "campaign_id": "c", "adset_id": "a"}
    return ids | {
        "spend": spend,
        "value": value,
        "url_parameters": f"utm_campaign={tag}",
    }


def make_restatement(
    restatement_id: int, day: int, row: dict, withdrawn: bool = False
) -> dict:
    return row | {
        "restatement_id": restatement_id,
        "restated_at": issue_timestamp(day),
        "withdrawn": withdrawn,
    }


def open_table(spark, path) -> StoredTable:
    return StoredTable(Location(spark, path))


def test_deliveries_emit_each_change_type_and_skip_no_ops(spark, tmp_path):
    restatements = [
        make_restatement(1, 1, make_row("raised", 25, value=3)),
        make_restatement(2, 1, make_row("gone", 0), withdrawn=True),
        make_restatement(3, 1, make_row("confirmed", 30)),
        # Google reports this row too, so it stays in the report.
        make_restatement(4, 1, make_row("copied", 0), withdrawn=True),
        make_restatement(5, 1, make_row("free", 0, day=None)),
    ]
    lines = [
        "2024-05-01,C,A,7,,,,,9,utm_campaign=new",
        "2024-05-01,C,A,30,,,,,,utm_campaign=confirmed",
    ]
    source = write_tables(
        tmp_path,
        facebook=[
            make_row("raised", 10),
            make_row("gone", 20),
            make_row("confirmed", 30),
            make_row("copied", 40),
        ],
        google=[make_row("copied", 40) | {"campaign_name": "C", "adset_name": "A"}],
        restatements=restatements * 2,
        lines=[
            (n, "a.csv", text) for n, text in enumerate([*lines, lines[0], "cut,short"])
        ],
        **NAME_TABLES,
    )
    columns = (
        "utm_campaign",
        "change_type",
        "spend_total",
        "spend_change",
        "value_change",
    )
    assert sorted(collect_rows(jobs.apply_deliveries(spark, source), *columns)) == [
        ("free", "insert", 0, 0, 0),
        ("gone", "delete", None, -20, 0),
        ("new", "insert", 7, 7, 9),
        ("raised", "update", 25, 15, 3),
    ]


def test_new_delivery_after_crash_rebuilds_all_tables(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        restatements=[make_restatement(1, 1, make_row("x", 5))],
        **NAME_TABLES,
    )
    with stopped_at("utm_kpis_changes/versions"), pytest.raises(SimulatedCrash):
        jobs.apply_deliveries(spark, source, tmp_path)
    append_to_tables(source, restatements=[make_restatement(2, 2, make_row("x", 8))])
    assert collect_rows(
        jobs.apply_deliveries(spark, source, tmp_path), "spend_change"
    ) == [(8,)]
    assert collect_rows(
        open_table(spark, tmp_path / "corrected_utm_kpis").read(), "spend_total"
    ) == [(8,)]


def test_incremental_runs_rewrite_only_affected_months_and_serve_changes_since_any_version(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "in",
        facebook=[
            make_row("x", 10),
            make_row("x", 20, JUNE_1) | {"adset_id": "new"},
            make_row("x", 30, None),
        ],
        restatements=[make_restatement(1, 1, make_row("extra", 5))],
        **NAME_TABLES,
    )
    partitioned_tables = [
        open_table(spark, tmp_path / name) for name in DELIVERY_TABLES[1:]
    ]

    def run_and_get_rewritten_months(**new_rows: list) -> set[str]:
        before = {folder for table in partitioned_tables for folder in table.folders()}
        jobs.apply_deliveries(spark, append_to_tables(source, **new_rows), tmp_path)
        after = {folder for table in partitioned_tables for folder in table.folders()}
        return {folder[-7:] for folder in before ^ after}

    assert run_and_get_rewritten_months() == {"2024-05", "2024-06", "undated"}
    restatements = [
        make_restatement(2, 2, make_row("extra", 5), withdrawn=True),
        make_restatement(3, 2, make_row("x", 11)),
    ]
    assert run_and_get_rewritten_months(restatements=restatements) == {"2024-05"}
    assert run_and_get_rewritten_months(adsets=[("new", "N"), ("a", "A")]) == {
        "2024-06"
    }
    assert run_and_get_rewritten_months(campaigns=[("unused", "U")]) == set()

    def get_changes_since(version: int) -> list[tuple]:
        changes_df, latest_version = report_changes(spark, tmp_path, version)
        assert latest_version == 3
        return sorted(
            collect_rows(changes_df, "change_type", "utm_campaign", "spend_change")
        )

    assert get_changes_since(0) == [
        ("insert", "x", 11),
        ("insert", "x", 20),
        ("insert", "x", 30),
    ]
    assert get_changes_since(1) == [
        ("delete", "extra", -5),
        ("insert", "x", 20),
        ("update", "x", 1),
    ]
    assert (get_changes_since(2), get_changes_since(3)) == ([("insert", "x", 20)], [])
    assert all(
        "2024-06" in file for file in report_changes(spark, tmp_path, 2)[0].inputFiles()
    )
    with pytest.raises(ValueError, match="no version 4"):
        get_changes_since(4)


def test_export_files_are_parsed_once_and_deleting_one_retracts_its_rows(
    spark, tmp_path, monkeypatch
):
    parsed_counts = []
    parse_lines = exports.parse_lines

    def parse_lines_spy(lines):
        parsed_counts.append(lines.count())
        return parse_lines(lines)

    monkeypatch.setattr(exports, "parse_lines", parse_lines_spy)
    initial_lines = [(1, "a.csv", "2024-05-01,C,A,7,,,,,,"), (2, "a.csv", "cut,short")]
    source = write_tables(tmp_path / "in", lines=initial_lines)
    (first_file,) = Path(EXPORT_LINES.path(source)).iterdir()

    def run_delivery(**new_rows: list) -> tuple[list, list]:
        changes_df = jobs.apply_deliveries(
            spark, append_to_tables(source, **new_rows), tmp_path
        )
        rejected_df = open_table(spark, tmp_path / "rejected_export_lines").read()
        return collect_rows(changes_df, "spend_total"), collect_rows(
            rejected_df, "line_id"
        )

    assert run_delivery() == ([(7,)], [(2,)])
    assert run_delivery(lines=[(3, "b.csv", "2024-05-01,C,A,30,,,,,,")]) == (
        [(37,)],
        [(2,)],
    )
    first_file.unlink()
    assert run_delivery() == ([(30,)], [])
    assert parsed_counts == [2, 1]


def test_late_restatement_is_merged_into_history_and_rewrites_only_its_partition(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "in",
        facebook=[make_row("x", 10), make_row("x", 10), make_row("x", 99, MAY_2)],
        restatements=[
            make_restatement(1, 2, make_row("x", 11)),
            make_restatement(2, 9, make_row("x", 14), withdrawn=True),
        ],
    )
    jobs.build_row_history(spark, source, tmp_path)
    table = open_table(spark, tmp_path / "facebook_history")
    before = set(table.folders())

    append_to_tables(
        source,
        restatements=[
            make_restatement(4, 5, make_row("x", 13)),
            make_restatement(3, 5, make_row("x", 12)),
        ]
        * 2,
    )
    history_df = jobs.build_row_history(spark, source, tmp_path)
    assert sorted(
        collect_rows(history_df.selectExpr("spend", "day(valid_from)", "day(valid_to)"))
    ) == [
        *[(10, None, 2)] * 2,
        *[(11, 2, 5), (12, 5, 5), (13, 5, 9), (14, 9, None)],
        (99, None, None),
    ]
    assert [folder[-10:] for folder in set(table.folders()) - before] == ["2024-05-01"]

    timestamps = [
        issue_timestamp(2) - timedelta(microseconds=1),
        issue_timestamp(2),
        issue_timestamp(5),
        issue_timestamp(9),
    ]
    spend_snapshots = [
        feed_as_of(history_df, timestamp).groupBy().sum("spend")
        for timestamp in timestamps
    ]
    assert [total.first()[0] - 99 for total in spend_snapshots] == [20, 11, 13, 0]


def test_incremental_history_matches_full_build_despite_crashes(
    spark, awkward, tmp_path
):
    tables = samples.make_edge_case_tables()
    source = tmp_path / "in"
    crash_points = ["facebook_history/versions"] * 2 + ["history_feed_files/versions"]
    for batch_index, crash_point in enumerate(crash_points):
        append_to_tables(
            source,
            **{
                name: tables[name][batch_index::3]
                for name in ("facebook", "restatements")
            },
        )
        with stopped_at(crash_point, after=batch_index > 0), pytest.raises(
            SimulatedCrash
        ):
            jobs.build_row_history(spark, source, tmp_path)
        history_df = jobs.build_row_history(spark, source, tmp_path)
        shutil.rmtree(RESTATEMENTS.path(source))
    assert_matches_statement(history_df, "build_row_history", awkward)
    current_df = history_df.filter("valid_to IS NULL AND NOT withdrawn")
    assert_matches_statement(
        current_df.select(*FACEBOOK.columns, "restatement_id"),
        "upsert_restated_rows",
        awkward,
    )


def test_monthly_revisions_report_totals_as_of_each_restatement_date(spark, tmp_path):
    restatements = [
        make_restatement(1, 2, make_row("x", 11)),
        make_restatement(2, 2, make_row("x", 12)),
    ]
    restatements += [
        make_restatement(3, 5, make_row("new", 7, MAY_2)),
        make_restatement(4, 9, make_row("x", 1), withdrawn=True),
    ]
    source = write_tables(
        tmp_path, facebook=[make_row("x", 10)] * 2, restatements=restatements * 2
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        revisions_df = quality.monthly_revisions(spark, source)
        actual = collect_rows(
            revisions_df.selectExpr(
                "day(as_of)", "n_rows", "total_spend", "spend_change"
            )
        )
    assert set(actual) == {
        (None, 2, 20, 20),
        (2, 1, 12, -8),
        (5, 2, 19, 7),
        (9, 1, 7, -12),
    }


def test_with_next_row_links_skewed_key_across_partitions(spark):
    df = spark.range(2000).selectExpr("if(id < 5, NULL, 'hot') AS key", "id")
    with configured(spark, LARGE_DATA_SETTINGS):
        linked_df = with_next_row(df, ["key", "id"])
        actual = sorted(
            collect_rows(linked_df.selectExpr("id", "next.id", "spark_partition_id()"))
        )
    assert [row[:2] for row in actual] == list(
        zip(range(2000), [*range(1, 2000), None])
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1800


def test_reconciliation_carries_open_value_forward_and_quarantines_invalid_sales(
    spark, tmp_path
):
    entries = [
        (MAY_2, "C", 30),
        (MAY_2, "C", 30),
        (JUNE_1, "C", 50),
        (JUNE_1, "C", -20),
    ]
    entries += [(None, "C", 7), (None, None, 1), (MAY_1, "C", None)]
    source = write_tables(
        tmp_path / "in",
        facebook=[make_row("x", 40, value=100), make_row("x", 0, None, value=5)],
        sales=[(n, *entry) for n, entry in enumerate(entries)],
        **NAME_TABLES,
    )
    with stopped_at("sales_statement/versions"), pytest.raises(SimulatedCrash):
        jobs.reconcile_booked_sales(spark, source, tmp_path)
    assert set(collect_rows(jobs.reconcile_booked_sales(spark, source, tmp_path))) == {
        ("C", MAY_1, "both", 40, 100, 60, 40, 1.5, 0.5),
        ("C", JUNE_1, "books", 0, 0, 30, 10, None, None),
        ("C", None, "feeds", 0, 5, 0, 15, None, None),
    }
    quarantined = collect_rows(
        open_table(spark, tmp_path / "quarantined_sales").read(), "entry_id", "reasons"
    )
    assert sorted(quarantined) == [
        (4, "no_date"),
        (5, "no_date,no_campaign"),
        (6, "no_amount"),
    ]


def test_fractional_sales_fail_schema_validation_before_any_write(
    spark, awkward, tmp_path
):
    source = {table.name: table.read(spark, awkward) for table in ALL_TABLES}
    source[SALES.name] = source[SALES.name].selectExpr(
        "* EXCEPT (sales)", "sales / 100 AS sales"
    )
    with pytest.raises(SchemaError, match="column sales is double"):
        jobs.reconcile_booked_sales(spark, source, tmp_path)
    assert not any(tmp_path.iterdir())
