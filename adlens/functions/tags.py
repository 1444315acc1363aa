"""Tag extraction and decoding. A tag is the `utm_campaign` value in a row's URL parameters."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_KEY = "utm_campaign"

_UNESCAPED_PERCENT = "%(?![0-9A-Fa-f]{2})"
_ZERO_OR_NON_ASCII_ESCAPE = "%(00|[89A-Fa-f][0-9A-Fa-f])"

# Match percent-encoded, well-formed UTF-8 sequences of two to four bytes (RFC 3629).
_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_ESCAPED_CHARACTER = "(?i)%(?:{})".format(
    "|".join(
        [
            f"(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}",
            f"(?:e0%[ab][0-9a-f]|ed%[89][0-9a-f]|e[1-9a-cef]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}",
            f"(?:f0%[9ab][0-9a-f]|f4%8[0-9a-f]|f[1-3]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
        ]
    )
)


def extract_raw_parameter(
    key: str = TAG_KEY, url_col: str = "url_parameters"
) -> Column:
    """Extract the first non-empty value after `key=`, up to the next '&', or null if there is none.

    This is a regex search, not URL parsing: the key is case-sensitive and can match the suffix of
    a longer key, and a '#fragment' stays in the value.
    """
    return F.expr(_extract_parameter_sql(url_col, key, "([^&]+)"))


def extract_parameter(key: str = TAG_KEY, url_col: str = "url_parameters") -> Column:
    """Lowercase `extract_raw_parameter`, mapping 'nan' (the exports' null placeholder) to null."""
    return F.expr(_normalised_parameter_sql(url_col, key))


def percent_decode(text_col: str = TAG_KEY) -> Column:
    """Decode %HH escapes in one pass; return null if the result has a NUL byte or invalid UTF-8.

    A '+', or a '%' that does not start an escape, is left unchanged.
    """
    return F.expr(_try_decode_sql(text_col))


def has_unsupported_escape(text_col: str = TAG_KEY) -> Column:
    """Check whether `text_col` contains %00 or an escape of %80 or above; false for null."""
    return F.expr(_has_unsupported_escape_sql(text_col))


def strict_decode(text_col: str = TAG_KEY) -> Column:
    """Decode ASCII escapes in one pass, and fail the job on %00 or a non-ASCII escape."""
    return F.expr(_strict_decode_sql(text_col))


def decode_fully(text_col: str = TAG_KEY) -> Column:
    """Decode until a pass fails or changes nothing; return a struct of `text`, `passes`, `failed`.

    Any pass that changes the text shortens it, so its length bounds the number of passes.
    `aggregate` cannot exit early, so passes run in batches of 1, 2, 4 and so on, and the remaining
    batches are skipped once decoding has finished.
    """
    should_continue = "octet_length(state.decoded) < octet_length(state.text)"
    next_pass = f"""struct(
        state.decoded AS text, {_try_decode_sql("state.decoded")} AS decoded, number AS passes)"""
    pass_batch = f"""aggregate(
        sequence(shiftleft(1L, doublings), shiftleft(2L, doublings) - 1),
        state,
        (state, number) -> if({should_continue}, {next_pass}, state))"""
    return F.expr(
        f"""aggregate(
            sequence(0, int(log2(octet_length({text_col}) + 1))),
            struct({text_col} AS text, {_try_decode_sql(text_col)} AS decoded, 0L AS passes),
            (state, doublings) -> if({should_continue}, {pass_batch}, state),
            state -> struct(state.text, state.passes, state.decoded IS NULL AS failed))"""
    )


def canonicalize_tag(text_col: str) -> Column:
    """Lowercase, collapse runs of spaces, '+', '-' and '_' to one '_', and trim '_' at the ends."""
    return F.expr(f"btrim(regexp_replace(lower({text_col}), '[ +_-]+', '_'), '_')")


def sql_function_bodies(arg_name: str) -> dict[str, str]:
    """Return the body of each named SQL function, given the name of its one string argument."""
    return {
        "campaign_tag": _normalised_parameter_sql(arg_name, TAG_KEY),
        "percent_decode": _try_decode_sql(arg_name),
        "strict_decode": _strict_decode_sql(arg_name),
    }


def _extract_parameter_sql(url_col: str, key: str, value_pattern: str) -> str:
    if not re.fullmatch(r"[\w-]+", key):
        raise ValueError(
            f"A parameter key is made of letters, digits, '_' and '-'; got {key!r}"
        )
    return f"nullif(regexp_extract({url_col}, '{key}={value_pattern}', 1), '')"


def _normalised_parameter_sql(url_col: str, key: str) -> str:
    """Match 'nan' outside the capture group, so it ends the search but yields null."""
    return (
        f"lower({_extract_parameter_sql(url_col, key, '(?:(?i:nan)(?![^&])|([^&]+))')})"
    )


def _has_unsupported_escape_sql(text_col: str) -> str:
    return f"coalesce({text_col} RLIKE '{_ZERO_OR_NON_ASCII_ESCAPE}', false)"


def _strict_decode_sql(text_col: str) -> str:
    return f"""
        CASE WHEN {_has_unsupported_escape_sql(text_col)} THEN raise_error('The strict decoder refuses the tag ' || {text_col})
             WHEN {text_col} != '' THEN {_url_decode_sql(text_col)}
        END"""


def _url_decode_sql(text_col: str) -> str:
    """Build SQL for `url_decode`, escaping '+' and bare '%' first to bypass form-encoding rules."""
    escaped = f"replace(regexp_replace({text_col}, '{_UNESCAPED_PERCENT}', '%25'), '+', '%2B')"
    return f"if(contains({text_col}, '%'), url_decode({escaped}), {text_col})"


def _try_decode_sql(text_col: str) -> str:
    """Build SQL that validates the escapes up front, so the text is decoded only once."""
    valid_utf8_masked = f"regexp_replace({text_col}, '{_ESCAPED_CHARACTER}', '_')"
    return f"""
        CASE WHEN contains({text_col}, chr(0)) THEN NULL
             WHEN NOT contains({text_col}, '%') THEN {text_col}
             WHEN {valid_utf8_masked} NOT RLIKE '{_ZERO_OR_NON_ASCII_ESCAPE}' THEN {_url_decode_sql(text_col)}
        END"""
