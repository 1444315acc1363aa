"""Queries that run each corpus operator over its full table with production settings."""

import os
from os import PathLike
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import pii
from adlens.llm.importance import sample_by_importance
from adlens.llm.infilling import fill_in_middle, restore_text
from adlens.llm.jaccard_join import find_similarity_groups
from adlens.llm.licenses import scan_licenses
from adlens.llm.main_text import extract_main_text
from adlens.llm.mixing import MixConfig, cyclic_weights, sample_copy_counts
from adlens.llm.near_duplicates import find_near_duplicates
from adlens.llm.packing import estimate_group_count, pack_pieces
from adlens.llm.quality import STATISTIC_COLUMNS, RESULT_COLUMNS, apply_quality_rules
from adlens.llm.tables import (
    BENCHMARK,
    CAPTURES,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    LIST_ENTRIES,
    PAGES,
)
from adlens.llm.tokens import tokenize
from adlens.llm.top_k import search_top_k
from adlens.llm.toxicity import score_toxicity, train_toxicity_model
from adlens.llm.url_lists import apply_url_lists
from adlens.sources.tables import Source, read_tables

__all__ = [
    "capture_verdicts",
    "document_licenses",
    "document_quality",
    "importance_sample",
    "infilling_examples",
    "jaccard_groups",
    "near_duplicate_groups",
    "nearest_embeddings",
    "packed_pieces",
    "page_texts",
    "personal_data_spans",
    "source_mix",
    "toxicity_scores",
]

# Target 1.5x the corpus size, with at most two epochs per source.
TRAINING_MIX = MixConfig(cyclic_weights([3, 1, 2]), total_ratio=1.5, max_epochs=2)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048


def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's word, repetition and boilerplate statistics, and its `kept` flag."""
    quality_df = apply_quality_rules(DOCUMENTS.read(spark, source))
    return quality_df.select("doc_id", *STATISTIC_COLUMNS, *RESULT_COLUMNS)


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingles) and whether it is kept."""
    return find_near_duplicates(DOCUMENTS.read(spark, source), shingle_words=4).drop(
        "key"
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` labels."""
    docs = DOCUMENTS.read(spark, source)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(docs, LABELS.read(spark, source).filter(~held_out))
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(PAGES.read(spark, source))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def capture_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether each captured URL was blocked at fetch time, and by which list entry."""
    return apply_url_lists(*read_tables(spark, source, CAPTURES, LIST_ENTRIES))


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of words sampled from each document for training, and its source's target."""
    sampled_df = sample_copy_counts(DOCUMENTS.read(spark, source), TRAINING_MIX)
    exploded_df = sampled_df.withColumn("row", F.expr("explode(sequence(1, n_rows))"))
    return exploded_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def nearest_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector id."""
    vectors = EMBEDDINGS.read(spark, source)
    return search_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024)


def packed_pieces(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | PathLike | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = DOCUMENTS.read(spark, source)
    pieces = tokenize_for_training(docs, tokenizer_dir).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "repeat",
    )
    return pack_pieces(
        pieces, capacity=SEQUENCE_LENGTH, n_groups=estimate_group_count(docs)
    ).drop("repeat")


def tokenize_for_training(
    docs: DataFrame, tokenizer_dir: str | PathLike | None = None
) -> DataFrame:
    """Tokenize `docs`. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize(
        docs,
        tokenizer_path,
        end_id=END_OF_DOCUMENT_ID,
        max_length=SEQUENCE_LENGTH,
        word_by_word=True,
    )


def document_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the licenses detected in each document, along with the best match."""
    best_match = F.get("licenses", 0)
    return scan_licenses(DOCUMENTS.read(spark, source)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.size("licenses").cast("long").alias("n_licenses"),
        F.concat_ws(",", F.sort_array("licenses.license")).alias("all_licenses"),
    )


def personal_data_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the base recognizers."""

    def filter_spans(recognizer: pii.Recognizer) -> Column:
        return F.filter("spans", lambda span: span["kind"] == recognizer.kind)

    def serialize_spans(recognizers: tuple[pii.Recognizer, ...]) -> Column:
        spans = F.concat(*map(filter_spans, recognizers))
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", parts)

    return pii.find_personal_data(DOCUMENTS.read(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(rec)).cast("long").alias(f"n_{rec.kind}")
            for rec in pii.BASE_RECOGNIZERS
        ),
        F.sha2(serialize_spans(pii.BASE_RECOGNIZERS), 256).alias("base_sha256"),
        serialize_spans(pii.RECOGNIZERS).alias("spans"),
    )


def infilling_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and restored text."""
    return fill_in_middle(DOCUMENTS.read(spark, source)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def jaccard_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's group from an exact Jaccard similarity join on five-word shingles."""
    groups_df = find_similarity_groups(DOCUMENTS.read(spark, source))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def importance_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's importance weight against the benchmark and its rank in a 25% sample."""
    sampled_df = sample_by_importance(*read_tables(spark, source, DOCUMENTS, BENCHMARK))
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")
