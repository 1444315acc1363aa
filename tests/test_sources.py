"""Tests for schema validation, export parsing, versioned tables and scratch storage."""

from collections import defaultdict
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adlens import SchemaError
from adlens.plans import quality, reports
from adlens.sources import exports
from adlens.sources.locations import Location
from adlens.sources.scratch import materialize, new_scratch_folder
from adlens.sources.stored import StoredTable
from adlens.sources.tables import FACEBOOK, RESTATEMENTS
from tests import samples
from tests.support import configured, create_df, collect_rows

MAY, JUNE = date(2024, 5, 9), date(2024, 6, 9)


def parse_texts(spark, texts):
    lines = [(line_id, "export.csv", text) for line_id, text in enumerate(texts)]
    schema = "line_id bigint, file_name string, line_text string"
    return exports.parse_lines(create_df(spark, lines, schema))


def make_dated_df(spark, *rows):
    return create_df(spark, rows, "day date, n bigint")


@pytest.mark.parametrize("kind", ["double", "float", "decimal(12,2)", "string"])
def test_rejects_non_integer_measure_type(spark, awkward, kind):
    df = FACEBOOK.read(spark, awkward).withColumn("reach", F.col("reach").cast(kind))
    with pytest.raises(SchemaError, match="facebook_ads_basic_daily: column reach is"):
        reports.recent_cpc(spark, {FACEBOOK.name: df})


def test_rejects_missing_column_in_batch_and_streaming_reads(spark, awkward, tmp_path):
    FACEBOOK.read(spark, awkward).drop("leads").write.parquet(FACEBOOK.path(tmp_path))
    with pytest.raises(SchemaError, match="column leads is missing"):
        FACEBOOK.read(spark, tmp_path)
    with pytest.raises(SchemaError, match="column leads is missing"):
        FACEBOOK.read_stream(spark, tmp_path, 1)


def test_conform_normalizes_compatible_schema_differences(spark):
    df = spark.sql(
        """SELECT 'x' AS extra, 7 AS CAMPAIGN_ID, 'a' AS adset_id, NULL AS ad_date, 1Y AS spend,
                  2S AS impressions, 3 AS reach, 4BD AS clicks, 5L AS leads, NULL AS value,
                  '' AS url_parameters, 1 AS restatement_id, false AS withdrawn,
                  TIMESTAMP_NTZ '2024-05-01 12:00:00' AS restated_at"""
    )
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        conformed_df = RESTATEMENTS.conform(df)
        (row,) = conformed_df.toArrow().to_pylist()
    assert conformed_df.schema.simpleString() == RESTATEMENTS.schema.simpleString()
    assert (row["campaign_id"], row["clicks"]) == ("7", 4)
    assert row["restated_at"] == datetime(2024, 5, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize("quote_all", [False, True])
def test_csv_round_trip_preserves_rows(spark, quote_all):
    rows = [
        *samples.make_edge_case_tables()["google"],
        (
            date(1, 1, 1),
            '"' * 20_000,
            ' a,"b" ',
            -(2**63),
            2**63 - 1,
            0,
            None,
            1,
            2,
            "\\",
        ),
    ]
    loaded_df = exports.select_loaded_rows(
        parse_texts(spark, [samples.to_csv_line(r, quote_all) for r in rows])
    )
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert [row[1:] for row in sorted(collect_rows(loaded_df))] == expected


def test_malformed_lines_are_rejected_with_reason(spark):
    parsed_df = parse_texts(spark, [*samples.MALFORMED_LINES, exports.HEADER, "", None])
    reasons = collect_rows(exports.rejected_lines(parsed_df), "line_text", "reason")
    assert dict(reasons) == samples.MALFORMED_LINES
    assert parsed_df.filter("outcome = 'skipped'").count() == 3


def test_rejections_are_counted_per_file_and_reason(spark, awkward):
    malformed_ids = defaultdict(list)
    for line_id, file_name, text in samples.make_edge_case_tables()["lines"]:
        if text in samples.MALFORMED_LINES:
            malformed_ids[file_name, samples.MALFORMED_LINES[text]].append(line_id)
    expected = [
        (*key, len(line_ids), min(line_ids)) for key, line_ids in malformed_ids.items()
    ]
    assert sorted(collect_rows(quality.export_rejections(spark, awkward))) == sorted(
        expected
    )


def test_replace_periods_overwrites_or_clears_only_given_partitions(spark, tmp_path):
    table = StoredTable(Location(spark, tmp_path), month_of="day")
    table.replace(make_dated_df(spark, (MAY, 1), (JUNE, 2), (None, 3)))
    table.replace_periods(make_dated_df(spark, (MAY, 4)), ["2024-05", "undated"])
    assert sorted(collect_rows(table.read())) == [(MAY, 4), (JUNE, 2)]
    assert collect_rows(table.read(["2024-06"])) == [(JUNE, 2)]
    assert table.periods() == {"2024-05", "2024-06"}
    assert [path.partition("=")[2] for path in table.superseded()] == [
        "2024-05",
        "undated",
    ]


def test_failed_write_leaves_table_unchanged_and_deletes_no_files(spark, tmp_path):
    table = StoredTable(Location(spark, tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).selectExpr("1 div (id - 99) AS id"))
    assert collect_rows(table.read()) == [(0,)]
    table.replace(spark.range(5, 6))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == ([(0,)], [(5,)])
    assert len(table.superseded()) == 2
    assert all(Path(path).exists() for path in table.superseded())


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = StoredTable(Location(spark, tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(make_dated_df(spark, (MAY, batch_id)), batch_id)
    assert sorted(collect_rows(table.read())) == [(MAY, 0), (MAY, 1)]
    with pytest.raises(ValueError, match="checkpoint is older"):
        table.append(make_dated_df(spark, (MAY, 0)), 0)


def test_new_reader_sees_latest_version(spark, tmp_path):
    writer = StoredTable(Location(spark, tmp_path))
    for version in range(9):
        writer.replace(make_dated_df(spark, (MAY, version)))
        assert collect_rows(StoredTable(Location(spark, tmp_path)).read()) == [
            (MAY, version)
        ]


def test_concurrent_write_fails_for_last_committer(spark, tmp_path):
    location = Location(spark, tmp_path)
    with pytest.raises(FileExistsError), location.staged("result") as staging_path:
        staging_path.write_text("slower")
        (location / "result").write_text("faster")
    assert (location / "result").read_text() == "faster"


def test_materialized_rows_are_computed_once(spark):
    df = materialize(spark.range(50).selectExpr("unix_micros(now()) + id AS stamp"))
    assert sorted(collect_rows(df)) == sorted(collect_rows(df, "stamp"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
