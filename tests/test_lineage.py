"""Test that changes in the UTM report are attributed to the deliveries that caused them."""

from adlens.plans import quality
from tests.support import collect_rows, write_tables
from tests.test_deliveries import NAME_TABLES, make_restatement, make_row


def test_attributes_changes_only_to_deliveries_that_affect_deduplicated_rows(
    spark, tmp_path
):
    restatements = [
        make_restatement(1, 1, make_row("raised", 99)),
        make_restatement(2, 2, make_row("raised", 25, value=3)),
        make_restatement(3, 1, make_row("confirmed", 30)),
        # Google reports this row too, with 0 in place of null, so it stays in the report.
        make_restatement(4, 1, make_row("copied", 0), withdrawn=True),
        # The report deduplicates these two rows into one, so both must be withdrawn to remove it.
        make_restatement(6, 1, make_row("gone", 0), withdrawn=True),
        make_restatement(5, 2, make_row("GONE", 0), withdrawn=True),
        make_restatement(7, 1, make_row("nameless", 5) | {"adset_id": "unlisted"}),
    ]
    lines = ["2024-05-01,C,A,7,,,,,9,utm_campaign=raised"] * 2
    lines += ["2024-05-01,C,A,30,,,,,,utm_campaign=confirmed", "cut,short"]
    spend_by_tag = {
        "raised": 10,
        "gone": 20,
        "GONE": 20,
        "confirmed": 30,
        "copied": 40,
        "untouched": 50,
    }
    source = write_tables(
        tmp_path,
        facebook=[make_row(tag, spend) for tag, spend in spend_by_tag.items()],
        google=[
            make_row("copied", 40, value=0) | {"campaign_name": "C", "adset_name": "A"}
        ],
        restatements=restatements * 2,
        lines=[(n, "a.csv", text) for n, text in enumerate(lines, 1)],
        **NAME_TABLES,
    )
    causes_df = quality.report_change_causes(spark, source)
    assert sorted(
        collect_rows(causes_df.drop("ad_date", "campaign_name", "adset_name"))
    ) == [
        ("gone", "restatement", 5, 0, 1, -20, 0),
        ("raised", "export_line", 1, 1, 0, 7, 9),
        ("raised", "restatement", 2, 1, 1, 15, 3),
    ]
