"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input folder. All but the last
return the `documents` schema. Every stage processes full texts, drops extra columns and returns an
empty result for empty input. Usage:

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import build_session
from adlens.llm.mixing import mix_sources
from adlens.llm.near_duplicates import drop_near_duplicates
from adlens.llm.packing import estimate_group_count, pack_pieces
from adlens.llm.pii import find_personal_data
from adlens.llm.quality import apply_quality_rules
from adlens.llm.queries import SEQUENCE_LENGTH, TRAINING_MIX, tokenize_for_training
from adlens.llm.tables import DOCUMENTS
from adlens.sources.scratch import materialize, working_tables


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, and strip boilerplate from the rest.

    Null and empty texts are dropped. Null sources are treated as one host, and duplicate rows are
    kept or dropped together. Thresholds are inclusive.
    """
    return _replace_text(apply_quality_rules(docs).filter("kept"), "clean_text")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates.

    Ties on id and text are broken by `lang`, `source` and `n_chars`, serialized as JSON. Texts with
    no words are never considered duplicates, and null ids sort last.
    """
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders.

    All rows are kept, including duplicates, and null or empty texts are unchanged. Overlapping
    spans are merged into one placeholder, labeled after the first span.
    """
    return _replace_text(find_personal_data(docs), "redacted_text")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their `doc_id`.

    Null sources are treated as one source, null texts count as zero words, and duplicate rows are
    sampled together. Documents of equal size are ordered by a deterministic shuffle.
    """
    return DOCUMENTS.conform(mix_sources(docs, TRAINING_MIX))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the resulting chunks, with their `ids`, into training sequences.

    Duplicate rows are each packed, and a null or empty text yields only the end-of-document token.
    Chunks of equal length are ordered by a deterministic shuffle.
    """
    return pack_pieces(
        tokenize_for_training(docs),
        capacity=SEQUENCE_LENGTH,
        n_groups=estimate_group_count(docs),
    )


STAGES = [
    ("quality_rules", keep_quality_documents),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_targets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to the documents in `sf_dir`.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir`, so losing an
    executor only reruns tasks of the current stage.
    """
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as store:
        docs = DOCUMENTS.read(spark, sf_dir)
        for stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _replace_text(docs: DataFrame, text_col: str) -> DataFrame:
    n_chars = F.length(text_col).cast("long")
    return DOCUMENTS.conform(
        docs.withColumns({"text": F.col(text_col), "n_chars": n_chars})
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
