"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.expressions import split_words
from adlens.llm.tables import PassthroughColumns, document_key
from adlens.operators.joins import lookup_join
from adlens.operators.ranking import running_totals
from adlens.sources.scratch import working_tables

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size` in words.
WeightFunction = Callable[[DataFrame], DataFrame]

# Fixed-point scale for expected copy counts, so that they can be summed exactly as integers.
PARTS_PER_COPY = 10**12


def explicit_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        weighted = lookup_join(
            sources, weights_df, ["source"], "left", nulls_match=True
        )
        return weighted.fillna({"weight": 0.0})

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = running_totals(
            sources, [F.asc_nulls_last("source")], {"place": "1"}
        )
        index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn("weight", F.lit(list(map(float, cycle)))[index]).drop(
            "place"
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `total_ratio` times the corpus word count, allocated by `weights`.

    Each source is capped at `max_epochs` epochs. Its shortfall is redistributed to the other
    sources by weight, so the mix is smaller than requested only if none has capacity left.
    """

    weights: WeightFunction
    total_ratio: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the number of `copies` of each (`doc_id`, `source`, `text`) row to include in the mix.

    Within a source, documents are sorted by size and assigned consecutive intervals whose lengths
    are their expected copy counts. All intervals are shifted by one random offset, and a document
    gets one copy per integer in its interval. Each count is therefore the expected value rounded up
    or down, and a source deviates from its target by less than its largest document. The result is
    deterministic for a given input and seed.

    Returns `key`, `doc_id`, `source`, `size`, `source_size` and `target` (all in words), `copies`
    and `n_rows`. Rows with the same id, source and text are collapsed into one row and sampled as a
    single long document: each of the `n_rows` duplicates gets `copies` copies. Ties in size are
    broken randomly. Null or empty text has size 0, and sources of size 0 are not sampled. Null
    sources are grouped as one source, and a null id is treated as a regular id. Texts are never
    truncated. Other columns are ignored. Empty input returns no rows.
    """
    doc_sizes = docs.select(
        document_key("source", "text"),
        "source",
        F.size(split_words("text")).cast("long").alias("size"),
    )
    with working_tables(docs.sparkSession) as store:
        unique_docs = store(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
        )
        source_sizes = unique_docs.groupBy("source").agg(
            F.expr("sum(size * n_rows) AS source_size"), F.count("*").alias("n_units")
        )
        sources = _with_targets(store(config.weights(store(source_sizes))), config)
        docs_with_rates = lookup_join(
            unique_docs,
            store(_with_offsets(sources, config.seed)),
            ["source"],
            nulls_match=True,
        )
        # Running totals are range-partitioned on this order, so a skewed source spans many tasks.
        order = [
            "source",
            F.expr("size * n_rows"),
            F.xxhash64(F.lit(config.seed), "key"),
            "key",
        ]
        cumulative, _ = running_totals(docs_with_rates, order, {"line_end": "expected"})

    return cumulative.selectExpr(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"""(line_end + shift) div {PARTS_PER_COPY}
            - (line_end - expected + shift) div {PARTS_PER_COPY} AS copies""",
        "n_rows",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of `docs` according to `sample_copy_counts`, with a 0-based `copy` index.

    All input columns are preserved, except that an existing `copy` column is overwritten.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "source", "text"])
    copy_counts = (
        sample_copy_counts(docs, config).filter("copies > 0").select("key", "copies")
    )
    keyed_docs = passthrough.packed.select("*", document_key("source", "text"))
    sampled = keyed_docs.join(copy_counts.hint("shuffle_hash"), "key")
    exploded = sampled.withColumn(
        "copy", F.expr("explode(sequence(0, int(copies) - 1))")
    )
    return passthrough.unpack(exploded, ["copy"])


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target`, raising words per unit weight until no more sources are capped."""
    max_words = F.col("source_size") * config.max_epochs
    weight = F.greatest("weight", F.lit(0.0))
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= words_per_weight * weight
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 15)")),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, max_words.cast("double"))
            )
        words_per_weight = (config.total_ratio * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_n_capped = n_capped


def _with_offsets(sources: DataFrame, seed: int) -> DataFrame:
    """Add each source's `expected` copies per document and interval `shift`, in fixed-point units.

    All sources share one running total. The shift subtracts the total of the preceding sources,
    which resets the sum to 0, and adds the source's random offset.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    with_expected = sources.withColumn(
        "expected", (rate * PARTS_PER_COPY).cast("decimal(18, 0)")
    )
    cumulative, _ = running_totals(
        with_expected, ["source"], {"line_end": "expected * n_units"}
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(PARTS_PER_COPY))
    shift = offset - F.expr("line_end - expected * n_units")
    return cumulative.select(
        "source", "source_size", "target", "expected", shift.alias("shift")
    )
