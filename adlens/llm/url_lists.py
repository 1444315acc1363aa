"""URL filtering: match each capture against the list entries that were active at fetch time.

Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import PassthroughColumns
from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize, working_tables

# Supported actions in ascending precedence, which resolves same-day entries for the same pattern.
ACTIONS = ("remove", "allow", "block")

RESULT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries (`list_name`, `pattern`, `listed_on`, `action`) to validity intervals.

    A block or allow entry is valid from `valid_from` (inclusive) to `valid_to` (exclusive): the day
    its list next changes the action for that pattern, or null. Consecutive entries with the same
    action are merged. Entries without a date, a host or one of the `ACTIONS` are ignored, and null
    list names are treated as a single list.
    """
    actions = F.lit(list(ACTIONS))
    valid_entries = entries.select(
        "list_name",
        _normalise_url("pattern").alias("pattern"),
        F.col("listed_on").cast("date").alias("valid_from"),
        F.array_position(actions, F.col("action")).cast("int").alias("strength"),
    ).filter("pattern IS NOT NULL AND valid_from IS NOT NULL AND strength > 0")
    # Deduplicate to one row per day first, so window partitions stay bounded even for hot patterns.
    daily_entries = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(
        F.element_at(actions, F.max("strength")).alias("action")
    )
    pattern_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    changes = daily_entries.withColumn(
        "before", F.lag("action").over(pattern_window)
    ).filter("NOT action <=> before")
    return (
        changes.withColumn("valid_to", F.lead("valid_from").over(pattern_window))
        .filter("action != 'remove'")
        .select("list_name", "pattern", "action", "valid_from", "valid_to")
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the best-matching list entry to each (`url`, `fetched_at`).

    `entries` are as for `build_validity_intervals` and take effect at midnight UTC. The best match
    is reported as `list_name`, `pattern`, `valid_from` and `valid_to`, all null if there is none.
    A pattern is a host with an optional path; it also matches subdomains and subpaths at segment
    boundaries. Scheme, user, port, query, fragment, host case and a leading 'www.' are ignored. The
    active entry with the longest host wins, then the one with the longest path. Ties prefer block
    over allow, then the list whose name sorts first.

    A capture without a host or a fetch time matches nothing and is not blocked; the same applies to
    all captures if there are no entries. URLs are never truncated. Each input row produces one
    output row, including duplicates. Existing columns with the output names are overwritten.
    """
    passthrough = PassthroughColumns(captures, ["url", "fetched_at"])
    epoch_seconds = F.unix_seconds(F.col("fetched_at").cast("timestamp"))
    day = F.date_from_unix_date(F.floor(epoch_seconds / (24 * 60 * 60)).cast("int"))
    keyed_captures = passthrough.packed.withColumns(
        {"address": _normalise_url("url"), "day": day}
    )

    with working_tables(captures.sparkSession) as store:
        intervals = store(build_validity_intervals(entries))
        url_days = store(keyed_captures.select("address", "day").dropna().distinct())
        active_matches = lookup_join(
            _explode_candidate_patterns(url_days, intervals), intervals, ["pattern"]
        ).filter("valid_from <= day AND (valid_to IS NULL OR day < valid_to)")
        best_matches = active_matches.groupBy("address", "day").agg(F.expr("""min_by(
                    struct(action = 'block' AS blocked, list_name, pattern, valid_from, valid_to),
                    struct(-n_labels, -n_segments, action != 'block', list_name)
                ) AS entry"""))
        match_results = materialize(best_matches.select("address", "day", "entry.*"))

    joined_df = lookup_join(keyed_captures, match_results, ["address", "day"], "left")
    return passthrough.unpack(joined_df.fillna({"blocked": False}), RESULT_COLUMNS)


def _normalise_url(url_col: str) -> Column:
    """Return the normalised host and path, or null if there is no host."""
    host = F.rtrim(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), F.lit("."))
    path = F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2), F.lit("/"))
    return F.when(
        host != "", F.concat(F.regexp_replace(host, r"^www\.(?=.*\.)", ""), path)
    )


def _count_host_labels(url_col: str) -> Column:
    return F.size(F.split(F.substring_index(url_col, "/", 1), r"\."))


def _count_path_segments(url_col: str) -> Column:
    return F.size(F.split(url_col, "/")) - 1


def _explode_candidate_patterns(url_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each URL into every `pattern` that could match it, within the listed length range."""
    min_labels, max_labels, max_segments = intervals.agg(
        F.min(_count_host_labels("pattern")),
        F.max(_count_host_labels("pattern")),
        F.max(_count_path_segments("pattern")),
    ).first()

    def build_candidate(n_labels: Column, n_segments: Column) -> Column:
        host = F.substring_index("address", "/", 1)
        path = F.substr("address", F.length(host) + 1)
        pattern = F.concat(
            F.call_function("substring_index", host, F.lit("."), -n_labels),
            F.call_function("substring_index", path, F.lit("/"), n_segments + 1),
        )
        return F.struct(
            pattern.alias("pattern"),
            n_labels.alias("n_labels"),
            n_segments.alias("n_segments"),
        )

    label_counts = F.sequence(
        F.lit(1), F.least(_count_host_labels("address"), F.lit(max_labels or 1))
    )
    label_counts = F.filter(label_counts, lambda n: n >= (min_labels or 1))
    segment_counts = F.sequence(
        F.lit(0), F.least(_count_path_segments("address"), F.lit(max_segments or 0))
    )
    candidates = F.transform(
        label_counts,
        lambda n: F.transform(segment_counts, lambda depth: build_candidate(n, depth)),
    )
    return url_days.select("*", F.inline(F.flatten(candidates)))
