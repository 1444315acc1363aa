import random
import re
from collections.abc import Iterator
from itertools import accumulate, chain, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from adlens.llm import queries
from adlens.llm.license_templates import TEMPLATES
from adlens.llm.licenses import MAX_TEMPLATE_CHARS, scan_licenses
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_from_texts,
    get_executed_plan,
    read_sample_rows,
    make_sentence,
)
from tests.support import collect_rows


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def iter_candidate_spans(text: str) -> Iterator[tuple[range, set]]:
    """Yield the word positions and bigrams of every span between two sentence or line boundaries."""
    segments = [
        re.findall(r"[^\W_]+", segment.lower())
        for segment in re.split(r"[.!?]\s|\n", text)
    ]
    pairs = list(pairwise(chain(*segments)))
    for start, end in combinations(sorted({0, *accumulate(map(len, segments))}), 2):
        yield range(start, end), set(pairs[start : end - 1])


def brute_force_license_matches(text: str, min_dice: float) -> list[tuple]:
    templates = [
        (name, bigrams(template))
        for name, texts in TEMPLATES.items()
        for template in texts
    ]
    known_bigrams = set().union(*(template for _, template in templates))

    def find_best_match(passage: set) -> tuple[float, str]:
        return min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in templates
        )

    delimiters = (r"[.!?]\s", r"\n", r"\n[^\w\n]*\n")
    passages = {
        text,
        *(part for delimiter in delimiters for part in re.split(delimiter, text)),
    }
    matches = [find_best_match(bigrams(passage)) for passage in passages]
    spans = [
        (*find_best_match(span_bigrams), positions)
        for positions, span_bigrams in iter_candidate_spans(text)
        if 2 * len(span_bigrams & known_bigrams) >= min_dice * len(span_bigrams)
    ]
    covered_positions = set()
    for neg_dice, name, positions in sorted(
        spans, key=lambda span: (span[0], len(span[2]))
    ):
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            matches.append((neg_dice, name))
    best_scores = {}
    for neg_dice, name in matches:
        if -neg_dice >= min_dice:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))


def run_license_scan(spark, texts: list, *args, **kwargs) -> list[list[tuple]]:
    result = scan_licenses(
        make_documents_from_texts(spark, texts), *args, **kwargs
    ).orderBy("doc_id")
    return [
        list(map(tuple, licenses)) for (licenses,) in collect_rows(result, "licenses")
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)
    template_words = [
        template.split(" ") for texts in TEMPLATES.values() for template in texts
    ]

    def make_noisy_license() -> str:
        keep_probability = rng.choice([1, 0.95, 0.8])
        words = [
            word
            for word in rng.choice(template_words)
            if rng.random() < keep_probability
        ]
        return " ".join(words) + rng.choice(["\n", "\n\n", " ", " extra words\n"])

    texts = [
        "".join(make_noisy_license() for _ in range(rng.randrange(4)))
        for _ in range(200)
    ]
    expected = [brute_force_license_matches(text, min_dice) for text in texts]
    assert run_license_scan(spark, texts, min_dice=min_dice) == expected


def test_sample_documents_match_brute_force(spark, sample):
    result = queries.document_licenses(spark, sample)
    expected = {
        row["doc_id"]: ",".join(
            sorted(dict(brute_force_license_matches(row["text"], 0.8)))
        )
        for row in read_sample_rows(sample, "documents")
    }
    assert dict(collect_rows(result, "doc_id", "all_licenses")) == expected
    assert any(expected.values())
    assert_no_python_udfs(result)
    assert "Exchange" not in get_executed_plan(result)


def test_detects_comment_header_and_notice_at_end_of_long_text(spark):
    header = "\n".join(
        f" * {line.upper()}" for line in TEMPLATES["MIT"][-1].splitlines()
    )
    filler = "\n".join(make_sentence(n, 20) for n in range(5000))
    texts = [
        f"/*\n{header}\n */\n\n{make_sentence(1, 500)}",
        f"{filler}\nLicensed under CC BY-SA 4.0",
    ]
    assert run_license_scan(spark, texts) == [[("MIT", 1.0)], [("CC-BY-SA-4.0", 1.0)]]


def test_detects_multi_paragraph_and_multi_line_licenses_in_long_text(spark):
    bsd_2, bsd_3 = (
        re.sub(r" (?=\d\. |THIS SOFTWARE IS)", "\n\n", TEMPLATES[f"BSD-{n}-Clause"][-1])
        for n in (2, 3)
    )
    # The first lines of this notice match GPL-2.0 and GPL-3.0 equally well.
    wrapped_gpl = "\n".join(TEMPLATES["GPL-3.0"][-1].split())
    filler = make_sentence(1, 500)
    repeated_lines = "and so on\n" * 5000
    texts = [
        f"{bsd_2}\n\n{filler}",
        f"{filler}\n{bsd_3} {filler}",
        f"{repeated_lines}{bsd_2}\n\n{bsd_3}\n\n{filler}",
        f"{filler}\n{wrapped_gpl}\n{filler}",
    ]
    expected_names = [
        ["BSD-2-Clause"],
        ["BSD-3-Clause"],
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["GPL-3.0"],
    ]
    assert run_license_scan(spark, texts) == [
        [(name, 1.0) for name in names] for names in expected_names
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    templates = {
        "b": ["free for all"],
        "a": ["Free, for all!"],
        "wordless": ["", "one"],
    }
    texts = [None, "", "one", "free for all", "free for all"]
    assert run_license_scan(spark, texts, templates) == [
        [],
        [],
        [],
        [("a", 1.0)],
        [("a", 1.0)],
    ]


def test_handles_column_collisions_empty_input_and_no_templates(spark):
    docs = make_documents_from_texts(spark, ["x y"]).withColumns(
        {"licenses": F.lit(1), "passengers": F.lit(2)}
    )
    assert collect_rows(scan_licenses(docs, {}), "licenses", "passengers") == [([], 2)]
    assert run_license_scan(spark, []) == []


def test_rejects_templates_over_size_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        scan_licenses(
            make_documents_from_texts(spark, []),
            {"huge": ["x" * (MAX_TEMPLATE_CHARS + 1)]},
        )


def test_distinguishes_license_versions_and_project_notices(spark):
    prefix = "This work is licensed under a Creative Commons Attribution-NonCommercial"
    notices = {
        f"{prefix} 3.0 Unported License.": "CC-BY-NC-3.0",
        f"{prefix} 3.0 International License.": "CC-BY-NC-3.0",
        f"{prefix} 4.0 International License.": "CC-BY-NC-4.0",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
    }
    assert [name for ((name, _),) in run_license_scan(spark, list(notices))] == list(
        notices.values()
    )


def test_detects_legacy_creative_commons_spelling(spark):
    name = "Creative Commons Attribution-NoDerivs 3.0 Unported License"
    (row,) = scan_licenses(
        make_documents_from_texts(spark, [f"This work is licensed under a {name}."])
    ).collect()
    assert row.licenses[0].license == "CC-BY-ND-3.0"
