"""Check that the registered SQL views and functions return the same rows and tags as the reports."""

import pytest
from pyspark.errors import SparkRuntimeException

from adlens import jobs, register_sql, register_stored
from adlens.statements import load_statement
from tests.support import assert_matches_statement


@pytest.fixture(scope="module")
def session(spark, awkward):
    session = spark.newSession()
    register_sql(session, awkward)
    return session


def test_distinct_feed_is_registered_as_view(session, awkward):
    assert_matches_statement(
        session.sql("SELECT * FROM distinct_feed"), "distinct_feed", awkward
    )


def test_sql_functions_extract_and_decode_tags(session, awkward):
    decoded_df = session.sql(f"""SELECT media_source, ad_date, campaign, adset,
                   campaign_tag(url_parameters) AS utm_campaign,
                   percent_decode(campaign_tag(url_parameters)) AS decoded_utm_campaign
            FROM ({load_statement("both_platforms")})""")
    assert_matches_statement(decoded_df, "decode_tags", awkward)


def test_strict_decode_raises_on_invalid_tag_in_sql(session):
    assert session.sql("SELECT strict_decode('a%20b')").first()[0] == "a b"
    with pytest.raises(SparkRuntimeException, match="refuses the tag"):
        session.sql("SELECT strict_decode(utm_campaign) FROM distinct_feed").collect()


def test_stored_table_view_returns_only_current_version(session, awkward, tmp_path):
    for _ in range(2):
        jobs.store_named_feed(session, awkward, tmp_path)
    assert register_stored(session, tmp_path) == ["named_feed"]
    assert_matches_statement(
        session.sql("SELECT * FROM named_feed"), "store_named_feed", awkward
    )
