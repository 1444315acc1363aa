"""Strict line parser for Google's CSV exports.

Spark's CSV parser is permissive: it accepts stray quotes and loosely formatted dates. A malformed
line may contain incorrect amounts, so this parser enforces RFC 4180 and rejects it instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from adlens.sources.tables import GOOGLE

HEADER = ",".join(GOOGLE.columns)

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match. The
# quantifiers are possessive so that fields of any length match without backtracking.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Required format for each type. The cast then rejects invalid dates (30 February) and overflow.
_TYPE_PATTERNS = {
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    LongType(): r"\A-?[0-9]+\z",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ten typed columns, an `outcome` and, if rejected, a `reason`.

    The outcome is 'skipped' for headers and empty lines, otherwise 'loaded' or 'rejected'. Values
    are never trimmed or rounded, and an empty field is null whether or not it is quoted.
    """
    raw_fields = F.when(
        F.col("line_text").contains('"'),
        F.regexp_extract_all(F.expr("line_text || ','"), F.lit(_NEXT_FIELD_PATTERN)),
    ).otherwise(F.split("line_text", ","))
    unquote_sql = """transform(raw_fields, field -> if(
        startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))"""
    fields_df = lines.withColumn("raw_fields", raw_fields).withColumn(
        "fields", F.expr(unquote_sql)
    )

    column_exprs, type_checks = [], []
    for position, (name, data_type) in enumerate(GOOGLE.columns.items()):
        field_sql = f"get(fields, {position})"
        if data_type in _TYPE_PATTERNS:
            cast_sql = f"try_cast({field_sql} AS {data_type.simpleString()})"
            column_exprs.append(
                f"if({field_sql} RLIKE r'{_TYPE_PATTERNS[data_type]}', {cast_sql}, NULL) AS {name}"
            )
            type_checks.append(
                f"WHEN {name} IS NULL AND {field_sql} != '' THEN 'bad_{name}'"
            )
        else:
            column_exprs.append(f"nullif({field_sql}, '') AS {name}")

    return (
        fields_df.selectExpr(
            "*",
            *column_exprs,
            f"coalesce(line_text, '') IN ('', '{HEADER}') AS skipped",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN skipped THEN NULL
                     WHEN array_join(raw_fields, ',') != line_text THEN 'bad_quoting'
                     WHEN size(fields) != {len(GOOGLE.columns)} THEN 'bad_field_count'
                     {" ".join(type_checks)}
                END AS reason""",
            "if(skipped, 'skipped', if(reason IS NULL, 'loaded', 'rejected')) AS outcome",
        )
        .drop("raw_fields", "fields", "skipped")
    )


def select_loaded_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("outcome = 'loaded'").selectExpr("line_id", *GOOGLE.columns)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter("outcome = 'rejected'")
    return rejected_df.selectExpr("line_id", "file_name", "line_text", "reason")
