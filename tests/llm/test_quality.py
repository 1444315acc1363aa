import random
from collections import Counter

from pyspark.sql import functions as F

from adlens.llm import queries
from adlens.llm.quality import STATISTIC_COLUMNS, QualityThresholds, apply_quality_rules
from tests.llm.support import (
    WORD_PATTERN,
    assert_matches_statement,
    assert_no_python_udfs,
    make_documents,
    make_documents_from_texts,
    make_sentence,
)
from tests.support import LARGE_DATA_SETTINGS, configured, collect_rows

SMALL_HOST_LIMITS = QualityThresholds(min_words=1, max_line_docs=2, max_line_share=0.25)


def reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_document_quality_matches_sql_on_sample(spark, sample):
    result = queries.document_quality(spark, sample)
    assert_no_python_udfs(result)
    assert_matches_statement(result, "document_quality", sample, "documents")


def test_statistics_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = [None, "", " \n ", "a a a", "a a a a", "x\nx\n \n \nx ", "a b c x a b c"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    texts += [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=150_000))]
    actual = collect_rows(
        apply_quality_rules(make_documents_from_texts(spark, texts)),
        "doc_id",
        *STATISTIC_COLUMNS,
    )
    assert sorted(actual) == [
        (n, *reference_statistics(text)) for n, text in enumerate(texts)
    ]


def test_boilerplate_removal_and_kept_flag_match_reference(spark):
    rng = random.Random(1)

    def random_line() -> str:
        common_line = make_sentence(int(rng.expovariate(0.2)), 3)
        unique_line = make_sentence(rng.random(), 4)
        return rng.choice(
            [common_line, common_line.upper(), f"{common_line}, 12!", unique_line, "7"]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(1, 7))) for _ in range(90)
    ]
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.choice(texts)) for n in range(150)
    ]

    def normalize(line: str) -> str:
        return "".join(filter(str.isalpha, line)).lower()

    def reference_row(doc_id: int, host: str | None, text: str) -> tuple:
        host_texts = {other for _, source, other in rows if source == host}

        def is_boilerplate(line: str) -> bool:
            n_docs = sum(
                normalize(line) in map(normalize, other.split("\n"))
                for other in host_texts
            )
            return bool(normalize(line)) and n_docs > max(2, 0.25 * len(host_texts))

        removed_lines = list(filter(is_boilerplate, text.split("\n")))
        n_words, *_, n_repeated = reference_statistics(text)
        is_kept = 2 * n_repeated <= n_words and 2 * len("".join(removed_lines)) <= len(
            text
        )
        clean_text = "\n".join(
            line for line in text.split("\n") if line not in removed_lines
        )
        return doc_id, len(removed_lines), is_kept, clean_text

    result = apply_quality_rules(make_documents(spark, rows), SMALL_HOST_LIMITS)
    expected = [reference_row(*row) for row in rows]
    assert (
        sorted(collect_rows(result, "doc_id", "n_removed_lines", "kept", "clean_text"))
        == expected
    )
    assert {is_kept for _, n_removed, is_kept, _ in expected if n_removed} == {
        True,
        False,
    }


def test_base_rule_thresholds_are_inclusive(spark):
    def make_repetitive_text(n_words: int) -> str:
        return f"{make_sentence(1, n_words)} {make_sentence(2, 100 - 2 * n_words)} {make_sentence(1, n_words)}"

    texts = [
        make_sentence(3, 49),
        make_sentence(4, 50),
        make_repetitive_text(25),
        make_repetitive_text(26),
        None,
        "",
    ]
    result = apply_quality_rules(make_documents_from_texts(spark, texts)).orderBy(
        "doc_id"
    )
    expected_failed = [True, False, False, True, True, True]
    assert collect_rows(result, "base_failed", "kept", "clean_text") == [
        (failed, not failed, text) for failed, text in zip(expected_failed, texts)
    ]


def test_counts_lines_per_host_and_rejects_mostly_boilerplate_documents(spark):
    bodies = [make_sentence(n, 10) for n in range(20)]
    rows = [
        (1, "shop", f"Page 1 of 9: HOME\n{bodies[1]}\n---"),
        (2, "shop", f"{bodies[2]}\npage 22 of 9 - home\n---\npage of home"),
        (3, "shop", "Page 3 of 9: Home\n---\nok"),
        # Only two documents count: repeats within a document and duplicate texts each count once.
        (4, "blog", f"Page of home\n{bodies[4]}\nPage of home"),
        *((n, "blog", f"Page of home\n{bodies[5]}") for n in (5, 5, 6, 7)),
        # 3 of 12 documents does not exceed max_line_share (0.25).
        *((10 + n, "wiki", bodies[n] + "\nPage of home" * (n < 3)) for n in range(12)),
        *((None, None, f"{bodies[n]}\nunknown host") for n in range(3)),
    ]
    with configured(spark, LARGE_DATA_SETTINGS):
        result = apply_quality_rules(make_documents(spark, rows), SMALL_HOST_LIMITS)
        actual = collect_rows(result, "doc_id", "clean_text", "n_removed_lines", "kept")
    assert Counter(actual) == Counter(
        [
            (1, f"{bodies[1]}\n---", 1, True),
            (2, f"{bodies[2]}\n---", 2, True),
            (3, "---\nok", 1, False),
            *((doc_id, text, 0, True) for doc_id, _, text in rows[3:-3]),
            *((None, bodies[n], 1, True) for n in range(3)),
        ]
    )


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    extra_columns = {
        name: F.lit(name) for name in ("key", "passengers", "removed", "a.b`c", "KEPT")
    }
    result = apply_quality_rules(
        make_documents_from_texts(spark, [make_sentence(1, 60)]).withColumns(
            extra_columns
        )
    )
    row = result.first().asDict()
    assert [row[name] for name in list(extra_columns)[:-1]] == list(extra_columns)[:-1]
    assert row["kept"] is True and "KEPT" not in row


def test_empty_input(spark):
    assert apply_quality_rules(make_documents_from_texts(spark, [])).collect() == []
