"""Test column expressions against exact Python references. All malformed text is synthetic."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from urllib.parse import quote, unquote_to_bytes

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from adlens.functions import dates, metrics, tags
from tests.support import create_df, collect_rows

# Each example runs a Spark job, so use few examples and batch many values into each.
batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)

FRAGMENTS = (
    "%",
    "%2",
    "%25",
    "%20",
    "%2b",
    "+",
    "a",
    "F",
    "0",
    "25",
    "é",
    "😀",
    "\n",
    "\0",
    "�",
    "%00",
    "%7F",
    "%80",
    "%c0%af",
    "%C3",
    "%A9",
    "%C3%A9",
    "%e2%82",
    "%AC",
    "%ef%BF%bd",
    "%EF",
    "%ED%A0%80",
    "%F0%9F%98%80",
    "%F4%90%80%80",
    "%FF",
    "%-1",
    "%+1",
    "%٤١",
)
encoded_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join),
    min_size=60,
    max_size=120,
)
ALL_FRAGMENT_PAIRS = [first + second for first in FRAGMENTS for second in FRAGMENTS]
amounts = st.one_of(st.integers(-2000, 2000), st.integers(-(10**15), 10**15))


def decoded_once(text: str) -> str | None:
    try:
        decoded = unquote_to_bytes(text).decode()
    except UnicodeDecodeError:
        return None
    return None if "\0" in decoded else decoded


def format_two_decimals(value: Fraction) -> str:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    sign = "-" if value < 0 and hundredths else ""
    return f"{sign}{hundredths // 100}.{hundredths % 100:02}"


def evaluate_column(spark, column, values, schema="utm_campaign string") -> list:
    return [
        row[0]
        for row in create_df(spark, [(v,) for v in values], schema)
        .select(column)
        .collect()
    ]


@batch_settings
@given(texts=encoded_texts)
@example(texts=ALL_FRAGMENT_PAIRS)
def test_percent_decode(spark, texts):
    assert evaluate_column(spark, tags.percent_decode(), texts) == list(
        map(decoded_once, texts)
    )


@batch_settings
@given(texts=encoded_texts)
@example(texts=["a%2520b", "%" + "25" * 300 + "41", "%%34%31", "%25FF", "plain"])
def test_decode_fully(spark, texts):
    def reference_decode(text: str) -> tuple[str, int, bool]:
        passes = 0
        while (decoded := decoded_once(text)) not in (None, text):
            text, passes = decoded, passes + 1
        return text, passes, decoded is None

    texts = texts + [quote(quote(text)) for text in texts]
    assert list(map(tuple, evaluate_column(spark, tags.decode_fully(), texts))) == list(
        map(reference_decode, texts)
    )


def test_strict_decode_accepts_ascii_escapes(spark):
    cases = {
        "a%20b+c": "a b+c",
        "%2520": "%20",
        "50%é": "50%é",
        "%7f": "\x7f",
        "": None,
        None: None,
    }
    assert evaluate_column(spark, tags.strict_decode(), cases) == list(cases.values())


@pytest.mark.parametrize("tag", ["%00", "%80", "caf%C3%A9"])
def test_strict_decode_raises_on_nul_and_non_ascii_escapes(spark, tag):
    with pytest.raises(SparkRuntimeException, match="refuses the tag"):
        evaluate_column(spark, tags.strict_decode(), ["fine", tag])


def test_extract_parameter_returns_first_non_empty_value_lowercased(spark):
    cases = {
        "a=1&utm_campaign=Spring&b=2": "spring",
        "utm_campaign= КИЇВ ": " київ ",
        "xutm_campaign=a#b": "a#b",
        "utm_campaign=&utm_campaign=z": "z",
        "utm_campaign=%6Ean": "%6ean",
        "utm_campaign=nano": "nano",
        "utm_campaign=NaN&utm_campaign=z": None,
        "UTM_CAMPAIGN=a": None,
        "": None,
        None: None,
    }
    assert evaluate_column(
        spark, tags.extract_parameter(), cases, "url_parameters string"
    ) == list(cases.values())


@batch_settings
@given(pairs=st.lists(st.tuples(amounts, amounts), min_size=50, max_size=100))
@example(
    pairs=[
        (23, 160),
        (-23, 160),
        (1, -8),
        (-1, 10**9),
        (5, 0),
        (10**15 - 1, 2 * 10**17),
    ]
)
def test_formatted_metrics_are_rounded_exactly(spark, pairs):
    df = create_df(spark, pairs, "n bigint, d bigint").select(
        metrics.cpc_cents("n", "d"),
        metrics.cpm_cents("n", "d"),
        metrics.ctr_percent("n", "d"),
        metrics.romi_percent("n", "d"),
    )
    assert collect_rows(df) == [
        (
            (
                Decimal(format_two_decimals(Fraction(n, d))),
                Decimal(format_two_decimals(Fraction(1000 * n, d))),
                format_two_decimals(Fraction(100 * n, d)) + "%",
                format_two_decimals(Fraction(100 * (n - d), d)) + "%",
            )
            if d
            else (0, 0, "0%", "0%")
        )
        for n, d in pairs
    ]


def test_truncated_cpc_rounds_toward_zero(spark):
    cases = {
        (7, 2): 3,
        (-7, 2): -3,
        (7, -2): 0,
        (7, 0): None,
        (7, None): None,
        (None, -2): None,
    }
    df = create_df(spark, list(cases), "spend bigint, clicks bigint").select(
        metrics.truncated_cpc()
    )
    assert [cpc for (cpc,) in collect_rows(df)] == list(cases.values())


def test_month_label_key_and_filter(spark):
    days = [date(2024, 5, 31), date(2024, 9, 1), date(9999, 12, 31), None]

    def evaluate_on_days(column) -> list:
        return evaluate_column(spark, column, days, "ad_date date")

    assert evaluate_on_days(dates.month_label())[:2] == [
        "2024 May      ",
        "2024 September",
    ]
    assert evaluate_on_days(dates.month_key()) == [
        "2024-05",
        "2024-09",
        "9999-12",
        "undated",
    ]
    assert evaluate_on_days(dates.in_months(["2024-05", "9999-12", "undated"])) == [
        True,
        False,
        True,
        True,
    ]
    with pytest.raises(ValueError, match="2024-5"):
        dates.in_months(["2024-5"])
