"""Per-campaign media mix model that attributes conversion value to each platform's spend.

Each platform uses last-touch attribution over its own ads and records the value on that ad's date.
The carry-over estimated here is therefore usually zero; `sales_delay_by_platform` models conversion
lag. This model regresses a campaign's combined daily value on the spend on each platform:

    value = fb_effect * fb_pressure ** exponent + google_effect * google_pressure ** exponent

A platform's pressure is its adstock: the day's spend plus all earlier spend, decayed by a factor of
`carry_over` per day. An exponent below 1 gives diminishing returns. (Jin et al., "Bayesian Methods
for Media Mix Modeling with Carryover and Shape Effects", 2017, describe this family of models.)

For a given shape, i.e. a (carry-over, exponent) pair, both effects have a closed-form solution in a
few sufficient statistics. All campaigns and shapes are fitted in one aggregation, without iterating.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import feeds
from adlens.operators.ranking import top_n_per_group
from adlens.sources.scratch import materialize
from adlens.sources.tables import AdTables, Source, read_ads

# Expected error of a platform's reported value, as a fraction of the campaign's value.
# Reported values act as a prior where the daily data cannot identify the split: in short or noisy
# campaigns, and when the two platforms' spend is collinear.
REPORTED_VALUE_ERROR = 0.25

# Thresholds on twice the log-likelihood ratio: for a campaign's own shape against the best pooled
# shape, and for its fit against a constant daily value.
SHAPE_EVIDENCE_THRESHOLD = 12
FIT_EVIDENCE_THRESHOLD = 6

# Every Nth day is held out from training to evaluate the fit.
HOLD_OUT_EVERY = 5


def platform_value_attribution(
    spark: SparkSession,
    source: Source,
    *,
    carry_overs: Sequence[float] = (0, 0.3, 0.6, 0.9),
    exponents: Sequence[float] = (0.5, 0.75, 1),
) -> DataFrame:
    """Attribute the value of each named campaign with spend to Facebook and Google.

    The per-platform columns are `_spend` and `_reported_value` (both null if the platform has no
    rows), `_attributed_value`, and `_marginal_romi`, the return on one more cent. Attributed values
    sum to `total_value`. The split comes from the model when `basis` is 'fit'. If the model explains
    too little, it falls back to the reported values ('claims'), or to 'spend' if there are none. A
    platform with no spend is attributed no value.

    `carry_over` and `exponent` are the candidates with the best pooled fit across all campaigns,
    unless a campaign's own data strongly favours others. On the holdout days, `holdout_r_squared`
    is the fraction of variance explained, and `holdout_skill` is the relative reduction in squared
    error compared with predicting the training mean.
    """
    daily_df = _aggregate_campaign_days(read_ads(spark, source))
    fitted_df = _with_effects(
        _select_best_shapes(
            _compute_sufficient_statistics(
                _compute_adstock_responses(daily_df, carry_overs, exponents)
            )
        )
    )
    weight_exprs = _expand_per_platform(
        "coalesce({own}_effect * {own}_response, 0) AS {own}_fit",
        "if({own}_outlay > 0, greatest({own}_reported_value, 0), 0) AS {own}_claims",
    )
    basis_expr = f"""CASE WHEN fit_evidence > {FIT_EVIDENCE_THRESHOLD} AND fb_fit + google_fit > 0 THEN 'fit'
                     WHEN fb_claims + google_claims > 0 THEN 'claims' ELSE 'spend' END AS basis"""
    contribution_exprs = _expand_per_platform(
        """CASE basis WHEN 'fit' THEN {own}_fit WHEN 'claims' THEN {own}_claims
                      ELSE {own}_outlay END AS {own}_part"""
    )
    holdout_error = f"held_value_squares - {_explained_sum_of_squares_sql('held_')}"
    return fitted_df.selectExpr(
        "*", *weight_exprs, basis_expr, *contribution_exprs
    ).selectExpr(
        "campaign_name",
        "days + held_days AS n_days",
        "coalesce(fb_reported_value, 0) + coalesce(google_reported_value, 0) AS total_value",
        *_expand_per_platform(
            "{own}_spend",
            "{own}_reported_value",
            "{own}_part / (fb_part + google_part) * total_value AS {own}_attributed_value",
            """try_divide(exponent * {own}_attributed_value, {own}_outlay) - 1
               AS {own}_marginal_romi""",
        ),
        "basis",
        "carry_over",
        "exponent",
        f"1 - try_divide({holdout_error}, held_variance * held_days) AS holdout_r_squared",
        f"""1 - try_divide({holdout_error}, (held_variance + pow(held_mean - mean, 2)) * held_days)
            AS holdout_skill""",
    )


def _expand_per_platform(*templates: str) -> list[str]:
    """Render each SQL template per platform, with {own} as that platform and {other} the other."""
    return [
        template.format(own=own, other=other)
        for own, other in (feeds.PLATFORMS, feeds.PLATFORMS[::-1])
        for template in templates
    ]


def _aggregate_campaign_days(ads: AdTables) -> DataFrame:
    """Sum spend and value per campaign, day (nullable) and platform; null if there are no rows."""
    sum_exprs = _expand_per_platform(
        "sum(coalesce(spend, 0) * copies) FILTER (WHERE media_source = '{own}') AS {own}_spend",
        "sum(coalesce(value, 0) * copies) FILTER (WHERE media_source = '{own}') AS {own}_value",
    )
    return (
        feeds.named_feed(ads)
        .filter("campaign_name IS NOT NULL")
        .groupBy("campaign_name", F.unix_date("ad_date").alias("day"))
        .agg(*map(F.expr, sum_exprs))
    )


def _compute_adstock_responses(
    daily_df: DataFrame, carry_overs: Sequence[float], exponents: Sequence[float]
) -> DataFrame:
    """Return a row per campaign day and shape, with `fb` and `google` as adstock ** exponent.

    Adstock is accumulated over a campaign's full series, whose size is bounded by the number of
    calendar days. Undated spend and days with net refunds contribute nothing.
    """
    series = F.sort_array(
        F.collect_list(F.struct(*daily_df.drop("campaign_name").columns))
    )
    recurrence_exprs = _expand_per_platform(
        """if(today.day IS NULL, 0, greatest(today.{own}_spend, 0))
           + coalesce(pow(carry_over, today.day - before[0].day) * before[0].{own}, 0) AS {own}"""
    )
    adstock_expr = f"""aggregate(
        series,
        array(struct(int(NULL) AS day, 0D AS fb, 0D AS google)),
        (before, today) -> array(struct(today.day, {", ".join(recurrence_exprs)})) || before,
        latest_first -> slice(reverse(latest_first), 2, size(series)))"""
    return (
        daily_df.groupBy("campaign_name")
        .agg(series.alias("series"))
        .withColumn("carry_over", F.explode(F.lit(list(map(float, carry_overs)))))
        .withColumn("pressure", F.expr(adstock_expr))
        .selectExpr(
            "campaign_name", "carry_over", "inline(arrays_zip(series, pressure))"
        )
        .withColumn("exponent", F.explode(F.lit(list(map(float, exponents)))))
        .selectExpr(
            "*",
            "series.*",
            *_expand_per_platform("pow(pressure.{own}, exponent) AS {own}"),
        )
    )


def _compute_sufficient_statistics(responses: DataFrame) -> DataFrame:
    """Compute sufficient statistics per campaign and shape. `held_` columns cover holdout days.

    A platform's `_outlay` is its spend excluding days with net refunds.
    """
    product_exprs = [
        "1 AS days",
        "value * value AS value_squares",
        "fb * google AS overlap",
        *_expand_per_platform(
            "{own} * {own} AS {own}_squares", "{own} * value AS {own}_with_value"
        ),
    ]
    agg_exprs = _expand_per_platform(
        "sum({own}_spend) AS {own}_spend",
        "sum(greatest({own}_spend, 0)) AS {own}_outlay",
        "sum({own}_value) AS {own}_reported_value",
        "sum({own}) AS {own}_response",
        "try_divide(sum(if(seen, {own}_value, 0)), sum(if(seen, {own}, 0))) AS {own}_claim",
    )
    for prefix, condition in (("", "seen"), ("held_", "NOT seen")):
        for product, name in (expr.split(" AS ") for expr in product_exprs):
            agg_exprs.append(f"sum(if({condition}, {product}, 0)) AS {prefix}{name}")
        agg_exprs.append(f"avg(if({condition}, value, NULL)) AS {prefix}mean")
        agg_exprs.append(f"var_pop(if({condition}, value, NULL)) AS {prefix}variance")
    split_df = responses.selectExpr(
        "*",
        "double(coalesce(fb_value, 0) + coalesce(google_value, 0)) AS value",
        f"day % {HOLD_OUT_EVERY} != 0 AS seen",
    )
    stats_df = split_df.groupBy("campaign_name", "carry_over", "exponent").agg(
        *map(F.expr, agg_exprs)
    )
    return stats_df.filter("fb_outlay + google_outlay > 0")


def _select_best_shapes(stats_df: DataFrame) -> DataFrame:
    """Select each campaign's shape, with its `fit_evidence` and prior weight in days, `claim_days`.

    The larger the residual of the unregularized fit, the more weight the reported values get. One
    fully unexplained pseudo-day is added so that short series, which overfit easily, count for less.
    """
    unregularized_df = _with_effects(stats_df.withColumn("claim_days", F.lit(0)))
    scored_df = materialize(
        unregularized_df.selectExpr(
            *stats_df.columns,
            f"greatest(1 - try_divide({_explained_sum_of_squares_sql()}, value_squares), 1e-9) AS misfit",
            """coalesce(greatest(days - 3, 0)
                        * ln(try_divide(variance * days, misfit * value_squares)), 0)
               AS fit_evidence""",
        )
    )
    tie_breakers = ["carry_over", F.desc("exponent")]
    pooled_shape = (
        scored_df.groupBy("carry_over", "exponent")
        .agg(F.round(F.sum("fit_evidence"), 6).alias("evidence"))
        .orderBy(F.desc("evidence"), *tie_breakers)
        .limit(1)
        .select(F.struct("carry_over", "exponent"))
    )
    pooled_bonus = F.when(
        F.struct("carry_over", "exponent") == pooled_shape.scalar(),
        SHAPE_EVIDENCE_THRESHOLD,
    )
    adjusted_df = scored_df.withColumn(
        "merit", F.round(F.col("fit_evidence") + pooled_bonus.otherwise(0), 6)
    )
    noise_expr = "(misfit * days + 1) / greatest(days - 1, 1)"
    best_shapes = top_n_per_group(
        adjusted_df, ["campaign_name"], [F.desc("merit"), *tie_breakers], 1
    )
    return best_shapes.selectExpr(
        *scored_df.columns,
        f"{noise_expr} / pow({REPORTED_VALUE_ERROR}, 2) AS claim_days",
    )


def _with_effects(stats_df: DataFrame) -> DataFrame:
    """Fit both effects by non-negative least squares, regularized toward the reported values."""
    normal_equations = _expand_per_platform(
        "{own}_squares * claim_days / greatest(days, 1) AS {own}_pull",
        "{own}_squares + {own}_pull AS {own}_weight",
        "{own}_with_value + {own}_pull * coalesce({own}_claim, 0) AS {own}_target",
    )
    solutions = _expand_per_platform(
        """try_divide({own}_target * {other}_weight - {other}_target * overlap, determinant)
           AS {own}_jointly""",
        "greatest(try_divide({own}_target, {own}_weight), 0) AS {own}_alone",
    )
    return stats_df.selectExpr(
        "*",
        *normal_equations,
        "fb_weight * google_weight - overlap * overlap AS determinant",
        *solutions,
        """CASE WHEN determinant > 1e-9 * fb_weight * google_weight
                 AND fb_jointly >= 0 AND google_jointly >= 0 THEN 'both'
                WHEN fb_alone * fb_target >= google_alone * google_target THEN 'fb'
                ELSE 'google' END AS working""",
        *_expand_per_platform(
            """CASE working WHEN 'both' THEN {own}_jointly WHEN '{own}' THEN {own}_alone ELSE 0 END
               AS {own}_effect"""
        ),
    )


def _explained_sum_of_squares_sql(prefix: str = "") -> str:
    """Return SQL for the reduction in the sum of squared errors relative to zero effects."""
    platform_terms = _expand_per_platform(
        f"{{own}}_effect * (2 * {prefix}{{own}}_with_value"
        f" - {{own}}_effect * {prefix}{{own}}_squares)"
    )
    return f"({' + '.join(platform_terms)} - 2 * fb_effect * google_effect * {prefix}overlap)"
