"""Check tag queries that have no reference SQL, and sketch estimates, against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from adlens.plans import estimates, tags
from adlens.sources.tables import FACEBOOK, GOOGLE
from adlens.statements import load_statement
from tests.support import reference_components, collect_rows, collect_sql_rows

TAGGED_ROWS_SQL = f"({load_statement('tagged_rows')})"


def test_tag_families_match_connected_components(spark, any_input):
    edges = collect_sql_rows(
        any_input,
        f"""SELECT DISTINCT media_source, campaign, utm_campaign FROM {TAGGED_ROWS_SQL}
            WHERE campaign IS NOT NULL AND utm_campaign IS NOT NULL""",
    )
    n_tags = Counter(edge[:2] for edge in edges)
    expected = []
    for component in reference_components((edge[:2], edge[2]) for edge in edges):
        campaigns = {node for node in component if isinstance(node, tuple)}
        family_name = min(component - campaigns)
        expected += [
            (*key, n_tags[key], family_name, len(campaigns)) for key in campaigns
        ]
    assert sorted(collect_rows(tags.campaign_tag_families(spark, any_input))) == sorted(
        expected
    )


def test_strict_decoding_raises_unless_invalid_rows_are_quarantined(spark, awkward):
    with pytest.raises(SparkRuntimeException, match="refuses the tag"):
        tags.decode_tags_strict(spark, awkward, set_aside=False).collect()


def test_active_counts_are_within_five_percent(spark, any_input):
    exact = collect_sql_rows(
        any_input,
        f"""SELECT media_source, date_trunc('month', ad_date)::DATE AS month, count(*),
                   count(DISTINCT campaign), count(DISTINCT campaign || chr(1) || adset),
                   count(DISTINCT utm_campaign)
            FROM {TAGGED_ROWS_SQL} WHERE ad_date IS NOT NULL AND spend > 0
            GROUP BY GROUPING SETS ((media_source, month), (media_source))""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_active_counts(spark, any_input))
    }
    assert actual.keys() == {row[:2] for row in exact}
    for row in exact:
        assert actual[row[:2]][0] == row[2]
        assert actual[row[:2]][1:] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_cpc_quantiles_are_observed_values_within_rank_tolerance(spark, any_input):
    exact = collect_sql_rows(
        any_input,
        f"""SELECT media_source, date_trunc('month', ad_date)::DATE, list_sort(list(spend / clicks))
            FROM {TAGGED_ROWS_SQL} WHERE clicks > 0 AND spend IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_cpc_quantiles(spark, any_input))
    }
    assert actual.keys() == {row[:2] for row in exact}
    for platform, month, cpcs in exact:
        n_rows, *quantiles = actual[platform, month]
        assert n_rows == len(cpcs) and quantiles == sorted(quantiles)
        tolerance = 0.005 * n_rows + 1
        for prob, cpc in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(cpcs, cpc) + 1
            max_rank = bisect_right(cpcs, cpc)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= prob * n_rows <= max_rank + tolerance
            )


def assert_heavy_hitter_tags(
    actual: list[tuple], counts: dict[str, int], n_rows: int
) -> None:
    reported_tags = {tag for tag, _, _ in actual}
    assert reported_tags >= {
        tag for tag, count in counts.items() if count >= 0.001 * n_rows
    }
    for tag, estimate, n_tagged_rows in actual:
        assert n_tagged_rows == n_rows and counts[tag] >= 0.0005 * n_rows
        assert abs(estimate - counts[tag]) <= 0.0005 * n_rows


def test_heavy_hitter_tags_are_within_error_bounds(spark, any_input):
    counts = dict(collect_sql_rows(any_input, load_statement("rows_per_tag")))
    actual = collect_rows(estimates.approx_heavy_tags(spark, any_input))
    assert_heavy_hitter_tags(actual, counts, sum(counts.values()))


def test_heavy_hitter_tags_when_cardinality_exceeds_sketch_capacity(spark, empty):
    tag_expr = """CASE WHEN id % 1000 = 1 THEN 'borderline' WHEN id % 2500 = 3 THEN 'light'
                  WHEN id % 2 = 0 THEN 'hot' ELSE string(id) END"""
    df = spark.range(0, 500_000, 1, 7).selectExpr(
        f"'utm_campaign=' || {tag_expr} AS url_parameters"
    )
    source = {
        FACEBOOK.name: df.to(FACEBOOK.schema),
        GOOGLE.name: GOOGLE.read(spark, empty),
    }
    actual = collect_rows(estimates.approx_heavy_tags(spark, source))
    assert_heavy_hitter_tags(
        actual, {"hot": 250_000, "borderline": 500, "light": 200}, 500_000
    )
