"""Tests for URL blocklists and allowlists. All hosts and lists are synthetic."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from adlens.llm import queries
from adlens.llm.tables import CAPTURES, LIST_ENTRIES
from adlens.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tests.llm.support import assert_no_python_udfs
from tests.support import LARGE_DATA_SETTINGS, configured, create_df, collect_rows


def day(n: int) -> date:
    return date(2024, 1, 1) + timedelta(n)


def timestamp_at_day(days: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days)


def make_list_entries(spark, rows):
    return create_df(
        spark, rows, "list_name string, pattern string, listed_on date, action string"
    )


def make_captures(spark, rows):
    return create_df(spark, rows, "url string, fetched_at timestamp")


def test_builds_validity_intervals_from_dated_entries(spark):
    history = ["remove", "block", "block", "remove", "remove", "block", "allow"]
    rows = [
        ("l", "HTTP://www.Bad.test./", day(n), action)
        for n, action in enumerate(history)
    ]
    rows += [("l", "bad.test", day(5), "remove"), (None, "bad.test", day(9), "block")]
    rows += [
        ("l", None, day(0), "block"),
        ("l", "x.test", None, "block"),
        ("l", "x", day(0), "?"),
    ]
    assert Counter(
        collect_rows(build_validity_intervals(make_list_entries(spark, rows * 2)))
    ) == Counter(
        [
            ("l", "bad.test", "block", day(1), day(3)),
            ("l", "bad.test", "block", day(5), day(6)),
            ("l", "bad.test", "allow", day(6), None),
            (None, "bad.test", "block", day(9), None),
        ]
    )


def test_url_variants_interval_boundaries_and_nulls_in_non_utc_session(spark):
    entries = [
        ("l", "bad.test", day(1), "block"),
        ("l", "bad.test", day(3), "remove"),
        ("l", "bad.test/good", day(0), "allow"),
    ]
    expected = [
        ("http://bad.test", timestamp_at_day(0.99999), False),
        ("http://bad.test", timestamp_at_day(1), True),
        ("http://bad.test", timestamp_at_day(2.99999), True),
        ("http://bad.test", timestamp_at_day(3), False),
        *[("https://user@M.Bad.Test.:8080/a?b#c", timestamp_at_day(2), True)] * 2,
        ("bad.test/good/page", timestamp_at_day(2), False),
        ("bad.test/goodness", timestamp_at_day(2), True),
        ("http://notbad.test/bad.test?to=x@bad.test", timestamp_at_day(2), False),
        (
            "http://" + "a." * 20_000 + "bad.test" + "/b" * 50_000,
            timestamp_at_day(2),
            True,
        ),
        ("http://bad.test", None, False),
        (None, timestamp_at_day(2), False),
        ("", timestamp_at_day(2), False),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = apply_url_lists(
            make_captures(spark, expected), make_list_entries(spark, entries)
        )
        actual = collect_rows(result, "url", "blocked")
    assert Counter(actual) == Counter((url, blocked) for url, _, blocked in expected)
    assert_no_python_udfs(result)


def test_verdicts_match_reference_replay_with_skewed_host(spark):
    rng = random.Random(1)
    hosts = ["hot.test"] * 4 + ["a.hot.test", "b.a.hot.test", "cold.test", "test"]
    paths = ["", "/x", "/x/y", "/xy"]

    def random_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    entries = [
        (rng.choice("lm"), random_url(), day(rng.randrange(30)), rng.choice(ACTIONS))
        for _ in range(70)
    ]
    captures = [
        (random_url(), timestamp_at_day(rng.uniform(-2, 35))) for _ in range(1000)
    ]

    def reference_verdict(url: str, fetched_at: datetime) -> tuple:
        latest_actions = {}
        for name, pattern, listed_on, action in sorted(
            entries, key=lambda e: (e[2], ACTIONS.index(e[3]))
        ):
            if listed_on <= fetched_at.date():
                latest_actions[name, pattern] = action
        matches = [
            (-pattern.count("."), -pattern.count("/"), action != "block", name, pattern)
            for (name, pattern), action in latest_actions.items()
            if action != "remove" and f".{pattern}/" in f".{url}/"
        ]
        _, _, allowed, name, pattern = min(matches, default=(0, 0, True, None, None))
        return url, not allowed, name, pattern

    with configured(spark, LARGE_DATA_SETTINGS):
        result = apply_url_lists(
            make_captures(spark, captures), make_list_entries(spark, entries)
        )
        actual = collect_rows(result, "url", "blocked", "list_name", "pattern")
    assert Counter(actual) == Counter(reference_verdict(*row) for row in captures)


def test_conflicting_columns_and_empty_tables(spark):
    extra_columns = {
        name: F.lit(name) for name in ("address", "day", "blocked", "pattern")
    }
    captures = make_captures(spark, [("a.test", timestamp_at_day(0))]).withColumns(
        extra_columns
    )
    assert collect_rows(
        apply_url_lists(captures, make_list_entries(spark, [])), *extra_columns
    ) == [("address", "day", False, None)]
    entries = make_list_entries(spark, [("l", "a.test", day(0), "block")])
    assert apply_url_lists(make_captures(spark, []), entries).collect() == []


def test_query_reads_captures_and_entries_from_folder(spark, tmp_path):
    captures = make_captures(
        spark, [("https://bad.example/page", timestamp_at_day(n)) for n in (0, 2, 4)]
    )
    captures.withColumn("page_id", F.day("fetched_at")).write.parquet(
        CAPTURES.path(tmp_path)
    )
    entries = [
        ("abuse", "bad.example", day(1), "block"),
        ("abuse", "bad.example", day(3), "remove"),
    ]
    make_list_entries(spark, entries).write.parquet(LIST_ENTRIES.path(tmp_path))
    actual = collect_rows(
        queries.capture_verdicts(spark, tmp_path), "page_id", "blocked"
    )
    assert sorted(actual) == [(1, False), (3, True), (5, False)]
