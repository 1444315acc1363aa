"""PII detection: match candidate spans by regex, validate by checksum, and score by context words.

Uses only built-in Spark functions and requires no shuffle.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.expressions import let, or_empty, prefix_sums
from adlens.llm.tables import PassthroughColumns

# Context window on each side of a span, and the score adjustments for context words found in it.
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, -0.25

# Context words suggesting that a number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "tracking",
    "isbn",
    "sku",
    "part",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    `pattern` is a Java regex that must not match the empty string. Each match gets the base
    `score`, or is dropped if it fails `check`. Any of the `supporting_words` in its context boosts
    the score. `marker` is a substring that every match contains; texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str] = ()
    check: Callable[[Column], Column] | None = None
    marker: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""
    return F.length(_extract_digits(match)).between(13, 19) & F.call_function(
        "luhn_check", _extract_digits(match)
    )


def is_iban(match: Column) -> Column:
    """Validate the IBAN length and mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder
    must be 1.
    """

    def mod97_step(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.regexp_replace(match, " ", ""), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs with an all-zero group or an area number that is never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


# Country codes by IBAN length, from the public IBAN registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def _iban_pattern() -> str:
    """Build the IBAN regex.

    Known countries match an exact length, so a trailing 'BIC' or 'EUR' cannot break the checksum.
    """
    country_patterns = (
        f"(?:{countries.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = "....(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*country_patterns, fallback_pattern])})\b"


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SECRET_CONTEXT_WORDS = (
    "token",
    "secret",
    "key",
    "apikey",
    "password",
    "passwd",
    "bearer",
    "credential",
)

# These pass the default score threshold in any context. The possessive quantifiers and lookbehinds
# do not affect the matches; they keep matching linear and avoid stack overflows on long runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("email", "mail", "contact", "courriel", "correo"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        ("ip", "address", "client", "host"),
        is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, is_card_number
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        _PHONE_CONTEXT_WORDS,
        is_phone_number,
        marker="+",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        is_iban,
    ),
    # The next two have a fixed format, so they match even when next to other numbers.
    Recognizer(
        "grouped_card",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        0.6,
        _CARD_CONTEXT_WORDS,
        is_card_number,
    ),
    Recognizer(
        "area_phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        0.6,
        _PHONE_CONTEXT_WORDS,
        marker="(",
    ),
    # The rest need a supporting word to reach the default score threshold.
    Recognizer(
        "local_phone",
        r"\b[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.3,
        ("ssn", "social security"),
        is_social_security_number,
        marker="-",
    ),
    # A long alphanumeric token. The base score lets a supported match pass despite negative context.
    Recognizer(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++={0,2}",
        0.45,
        _SECRET_CONTEXT_WORDS,
    ),
)

# Every match of `RECOGNIZERS` contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect PII in `text` and add the `spans` and `redacted_text` columns.

    Each span is (`start`, `end`, `kind`, `score`), with zero-based, end-exclusive code point
    offsets. Spans are sorted by offset. Each recognizer takes its leftmost non-overlapping matches;
    substrings of a match that fails validation are not retried. Spans with identical offsets are
    deduplicated in favor of the earliest recognizer. Redaction replaces each span with `[KIND]`;
    overlapping spans are merged and use the kind of the first.

    Null or empty text has no spans and is left unchanged. Text is never truncated. Rows are
    processed independently, so duplicate rows get the same result and other columns have no effect.
    Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    passthrough = PassthroughColumns(docs, ["text"])
    text = or_empty("text")

    def run_recognizers(utf32: Column) -> Column:
        return F.concat(
            *(
                _find_candidate_spans(text, utf32, rec, i)
                for i, rec in enumerate(recognizers)
            )
        )

    candidates = let(_encode_utf32(text), run_recognizers)
    spans = _deduplicate_spans(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    if all(recognizer in RECOGNIZERS for recognizer in recognizers):
        spans = F.when(text.rlike(PREFILTER_PATTERN), spans).otherwise(F.array())
    # Emit the spans from a generator so they are evaluated once, however often they are referenced.
    spans_df = passthrough.packed.select("*", F.explode(F.array(spans)).alias("spans"))
    redacted_df = spans_df.withColumn(
        "redacted_text", _redact_spans(F.col("text"), F.col("spans"))
    )
    return passthrough.unpack(redacted_df, ["spans", "redacted_text"])


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, which can be sliced at any offset without a scan."""
    return F.encode(text, "UTF-32")


def _substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
    # Prepend a byte order mark, since the decoder consumes one.
    return F.decode(F.concat(F.lit("\ufeff".encode("utf-32-be")), byte_slice), "UTF-32")


def _find_candidate_spans(
    text: Column, utf32: Column, recognizer: Recognizer, rank: int
) -> Column:
    """Return all matches of one recognizer as spans, with a null score where validation fails.

    Spark does not return match offsets, so they are computed as prefix sums over the lengths of the
    matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            left_context = _substring_utf32(
                utf32, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
            )
            context = F.concat_ws(
                " ", left_context, _substring_utf32(utf32, end, end + CONTEXT_CHARS)
            )
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                F.lit(rank).alias("rank"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, matches[i], context).alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_sums(offset_deltas), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0, let(gaps, lambda gaps: build_spans(matches, gaps))
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.contains(recognizer.marker), let(matches, build_spans_if_matched)),
        F.array(),
    )


def _score_match(recognizer: Recognizer, match: Column, context: Column) -> Column:
    score = F.lit(recognizer.score)
    for words, adjustment in (
        (recognizer.supporting_words, SUPPORT),
        (NEGATIVE_CONTEXT_WORDS, DOUBT),
    ):
        if words:
            # Treat underscores as word boundaries, as in 'access_token'.
            words_pattern = (
                rf"(?iU)(?:\b|_)(?:{'|'.join(map(re.escape, words))})(?:\b|_)"
            )
            score += F.when(context.rlike(words_pattern), adjustment).otherwise(0.0)
    score = F.least(F.round(score, 6), F.lit(1.0))
    return F.when(recognizer.check(match), score) if recognizer.check else score


def _deduplicate_spans(spans: Column) -> Column:
    def get_offsets(span: Column) -> Column:
        return F.array(span["start"], span["end"])

    def keep_first(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: get_offsets(span)
            != get_offsets(F.get(sorted_spans, i - 1)),
        )

    return F.transform(
        let(F.sort_array(spans), keep_first), lambda span: span.dropFields("rank")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with `[KIND]` placeholders, merging any that overlap.

    With starts and ends sorted separately, text is retained only between an end and the next start.
    """

    def build_redacted_text(utf32: Column, ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            preceding_text = _substring_utf32(utf32, ends[i], span["start"])
            return F.when(
                span["start"] >= ends[i], F.concat(preceding_text, placeholder)
            )

        tail = _substring_utf32(utf32, F.element_at(ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), tail)

    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    redacted = let(
        _encode_utf32(text),
        lambda utf32: let(ends, lambda ends: build_redacted_text(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
