"""Tests for the command-line interface."""

import pytest

from adlens.catalog import QUERIES
from adlens.cli import main


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in lines] == list(QUERIES)
    assert all(len(words) > 4 for words in lines)


def test_describe_shows_options(capsys):
    main(["describe", "top_campaign_by_romi"])
    assert "--set min_spend=500000" in capsys.readouterr().out


def test_run_writes_report_with_options(spark, awkward, tmp_path):
    output = str(tmp_path / "report")
    path_args = ["--input", awkward, "--output", output]
    main(["run", "recent_cpc", *path_args, "--format", "csv", "--set", "limit=3"])
    report_df = spark.read.csv(output, header=True)
    assert (report_df.columns, report_df.count()) == (
        ["ad_date", "spend", "clicks", "cpc"],
        3,
    )


def test_report_filters_by_date_range_and_excludes_null_dates(spark, awkward, tmp_path):
    path_args = ["--input", awkward, "--output", str(tmp_path / "days")]
    main(
        [
            "run",
            "daily_source_totals",
            *path_args,
            "--since",
            "2024-02-01",
            "--until",
            "2024-02-03",
        ]
    )
    days = {
        str(row.ad_date) for row in spark.read.parquet(str(tmp_path / "days")).collect()
    }
    assert days == {"2024-02-01", "2024-02-02", "2024-02-03"}


def test_job_writes_under_output_directory(spark, awkward, tmp_path, capsys):
    main(["run", "store_named_feed", "--input", awkward, "--output", str(tmp_path)])
    assert (
        tmp_path / "named_feed"
    ).is_dir() and "media_source" in capsys.readouterr().out


def test_list_option_accepts_single_value(spark, awkward, capsys):
    main(
        ["run", "campaign_cpc_percentiles", "--input", awkward, "--set", "percents=75"]
    )
    assert "cpc_p75" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing"], "there is no query"),
        (["recent_cpc", "--set", "size=3"], "has no option size"),
        (["store_named_feed"], "needs --output"),
        (
            ["apply_deliveries", "--output", "out", "--since", "2024-05-01"],
            "takes no dates",
        ),
        (["recent_cpc"], "Path does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", "--input", "anywhere", *arguments])
    assert message in capsys.readouterr().err
