"""Decoding, performance reports and data quality checks for campaign tags."""

from adlens.plans.tags.decoding import (
    decode_failures,
    decode_nested_tags,
    decode_tags_strict,
    refused_tag_rows,
    tag_dictionary,
)
from adlens.plans.tags.hygiene import (
    campaign_tag_families,
    fill_missing_tags,
    misspelled_tags,
    tag_coverage,
    tag_spelling_variants,
)
from adlens.plans.tags.monthly import (
    monthly_tag_change,
    monthly_tag_kpis,
    top_tags_per_month,
)
from adlens.plans.tags.parameters import url_parameter_census, utm_channel_funnel

__all__ = [
    "campaign_tag_families",
    "decode_failures",
    "decode_nested_tags",
    "decode_tags_strict",
    "fill_missing_tags",
    "misspelled_tags",
    "monthly_tag_change",
    "monthly_tag_kpis",
    "refused_tag_rows",
    "tag_coverage",
    "tag_dictionary",
    "tag_spelling_variants",
    "top_tags_per_month",
    "url_parameter_census",
    "utm_channel_funnel",
]
