"""Test that megabyte-sized strings are processed without truncation. All inputs are synthetic."""

import pytest

from adlens.catalog import QUERIES
from tests import samples
from tests.support import assert_matches_statement, write_tables


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory) -> str:
    words = [f"wörd{number}" for number in range(3000)]
    urls = [
        "&".join(f"key{number}={number % 7}" for number in range(100_000))
        + "&utm_campaign=last",
        "utm_campaign=" + "é%2541+%" * 120_000,
        "utm_campaign=" + "%C3%A9" * 170_000 + "%FF",
    ]
    google_rows = [(None, " ".join(words), "", 1, 2, 3, 4, 5, 6, url) for url in urls]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        google=google_rows,
        campaigns=[("near", "_".join(words[800:])), ("far", "_".join(words[:2000]))],
        lines=[
            (n, "long.csv", samples.to_csv_line(row, n > 0))
            for n, row in enumerate(google_rows)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "tag_dictionary",
        "decode_nested_tags",
        "url_parameter_census",
        "match_campaigns_across_platforms",
        "load_google_export",
    ],
)
def test_query_matches_reference_sql_on_long_strings(spark, long_texts, name):
    assert_matches_statement(QUERIES[name](spark, long_texts), name, long_texts)
