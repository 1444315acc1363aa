"""Check the edit-distance join against a brute-force all-pairs join. All tags are synthetic."""

import random
from itertools import combinations, product

import pytest

from adlens.operators.typos import find_nearest_earlier, build_edit_patterns
from adlens.plans import tags
from adlens.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    create_df,
    collect_rows,
    write_tables,
)


def make_ranked_texts(spark, texts: list[str]):
    return create_df(
        spark, list(enumerate(dict.fromkeys(texts))), "place bigint, text string"
    )


def add_typos(
    original: list[str], n_edits: int, alphabet: str, rng: random.Random
) -> str:
    chars = list(original)
    for _ in range(n_edits):
        pos = rng.randint(0, len(chars))
        chars[pos : pos + rng.randrange(2)] = rng.sample(alphabet, rng.randrange(2))
    return "".join(chars)


def brute_force_nearest_earlier(texts) -> list[tuple]:
    pairs_df = texts.join(texts.toDF("earlier", "other")).filter("earlier < place")
    distances_df = pairs_df.selectExpr(
        "place", "levenshtein(text, other) AS distance", "earlier"
    )
    matches = sorted(collect_rows(distances_df.filter("distance <= 2")), reverse=True)
    return sorted({row[0]: row for row in matches}.values())


@pytest.mark.parametrize(
    ("alphabet", "longest", "n_originals"),
    [("ab", 14, 100), ("a:1é😀_", 9, 150), ("abc", 600, 8)],
)
def test_random_typos_match_brute_force(spark, alphabet, longest, n_originals):
    rng, texts = random.Random(1), []
    for _ in range(n_originals):
        original = rng.choices(alphabet, k=rng.randint(1, longest))
        texts += [
            add_typos(original, n_edits, alphabet, rng) for n_edits in (0, 1, 2, 2, 3)
        ]
    rng.shuffle(texts)
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = collect_rows(find_nearest_earlier(make_ranked_texts(spark, texts)))
    assert sorted(actual) == brute_force_nearest_earlier(
        make_ranked_texts(spark, texts)
    )


def test_patterns_per_tag_stay_bounded_as_templated_tag_count_grows(spark):
    def count_patterns_per_tag(n_tags: int) -> float:
        ids = random.Random(1).sample(range(10**7), n_tags)
        texts = make_ranked_texts(
            spark, [f"summer_sale_retargeting_{n}_all_regions" for n in ids]
        )
        return build_edit_patterns(texts, materialize).count() / n_tags

    small_avg = count_patterns_per_tag(1000)
    large_avg = count_patterns_per_tag(16_000)
    assert large_avg < 2 * small_avg < 200


@pytest.mark.parametrize("n_edits", [1, 2])
def test_patterns_per_tag_stay_bounded_for_misspellings_of_one_long_tag(spark, n_edits):
    rng = random.Random(1)
    original = rng.choices("abcdefgh", k=300)
    texts = make_ranked_texts(
        spark, [add_typos(original, n_edits, "abcdefgh", rng) for _ in range(3000)]
    )
    assert build_edit_patterns(texts, materialize).count() < 100 * texts.count()


@pytest.mark.parametrize("original", ["abababababab", "aaaaabaaaaa", "summer_sale"])
def test_dense_cluster_of_similar_tags_matches_brute_force(spark, original):
    rng = random.Random(1)
    base_tags = [[*prefix, *original] for prefix in ("", "xxxxx", "yyyyy", "zzzzz")]
    texts = [add_typos(tag, rng.randint(0, 3), original, rng) for tag in base_tags * 70]
    actual = collect_rows(find_nearest_earlier(make_ranked_texts(spark, texts)))
    assert sorted(actual) == brute_force_nearest_earlier(
        make_ranked_texts(spark, texts)
    )


def test_short_pairs_match_brute_force_whichever_text_is_on_the_heavy_paths(spark):
    """Isolate each case with unique markers and use filler texts to determine its heavy paths."""
    short_texts = [
        "".join(chars) for length in range(4) for chars in product("ab", repeat=length)
    ]
    texts = []
    for case, (pair, prefix_idx, suffix_idx) in enumerate(
        product(combinations(short_texts, 2), (0, 1), (0, 1))
    ):
        infixes = [
            *pair,
            *(f"{pair[prefix_idx]}${filler * 9}^{pair[suffix_idx]}" for filler in "xy"),
        ]
        marker = chr(0x4E00 + case) * 3
        texts += [f"{marker}^{infix}${marker}" for infix in infixes]
    actual = collect_rows(find_nearest_earlier(make_ranked_texts(spark, texts)))
    assert sorted(actual) == brute_force_nearest_earlier(
        make_ranked_texts(spark, texts)
    )


def test_matches_rank_by_edit_distance_then_frequency_at_any_tag_length(
    spark, tmp_path
):
    long_tag = "".join(random.Random(1).choices("abcdefgh", k=60_000))
    counts = {
        "summer_sale": 5,
        "Summer%20Sale": 4,
        "sumer-sale": 3,
        "sumer_sal": 2,
        "-": 9,
    }
    counts |= {
        "summer_salt": 3,
        "sumer_salt": 1,
        "smmr_sl": 1,
        long_tag: 2,
        f"{long_tag[1:-1]}ї": 1,
    }
    rows = [
        {"url_parameters": f"utm_campaign={tag}"}
        for tag in counts
        for _ in range(counts[tag])
    ]
    assert set(
        collect_rows(tags.misspelled_tags(spark, write_tables(tmp_path, google=rows)))
    ) == {
        ("sumer_sale", 3, "summer_sale", 9, 1),
        ("summer_salt", 3, "summer_sale", 9, 1),
        ("sumer_sal", 2, "sumer_sale", 3, 1),
        ("sumer_salt", 1, "sumer_sale", 3, 1),
        (f"{long_tag[1:-1]}ї", 1, long_tag, 2, 2),
    }
