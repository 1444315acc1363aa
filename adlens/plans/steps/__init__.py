"""Intermediate steps of the standard reports, each exposed as its own DataFrame.

Use these to debug a reported number: they show the rows at each stage, the totals before any
threshold is applied, and each metric alongside its operands.
"""

from adlens.plans.steps.ratios import (
    cpc,
    cpc_cents,
    cpm,
    cpm_cents,
    ctr,
    ctr_percent,
    romi,
    romi_null_safe,
    romi_percent,
)
from adlens.plans.steps.rows import (
    attach_names_inner,
    attach_names_left,
    cpc_integer,
    cpc_masked,
    decode_tags,
    extract_tag,
    fill_defaults,
    filter_positive,
    first_k,
    keep_winner_rows,
    merge_distinct,
    month_label,
    month_start,
    normalise_tag,
    project_columns,
    scan_adsets,
    scan_campaigns,
    scan_facebook_daily,
    scan_google_daily,
    shared_stage,
    sort_rows,
    stack_sources,
    tag_source,
)
from adlens.plans.steps.totals import (
    best_by,
    filter_totals,
    having_min_spend,
    ratio_of_sums,
    sum_by,
    sum_by_derived_key,
    sum_by_measure_keys,
)

__all__ = [
    "attach_names_inner",
    "attach_names_left",
    "best_by",
    "cpc",
    "cpc_cents",
    "cpc_integer",
    "cpc_masked",
    "cpm",
    "cpm_cents",
    "ctr",
    "ctr_percent",
    "decode_tags",
    "extract_tag",
    "fill_defaults",
    "filter_positive",
    "filter_totals",
    "first_k",
    "having_min_spend",
    "keep_winner_rows",
    "merge_distinct",
    "month_label",
    "month_start",
    "normalise_tag",
    "project_columns",
    "ratio_of_sums",
    "romi",
    "romi_null_safe",
    "romi_percent",
    "scan_adsets",
    "scan_campaigns",
    "scan_facebook_daily",
    "scan_google_daily",
    "shared_stage",
    "sort_rows",
    "stack_sources",
    "sum_by",
    "sum_by_derived_key",
    "sum_by_measure_keys",
    "tag_source",
]
