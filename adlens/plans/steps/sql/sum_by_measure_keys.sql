${adset_source_detail}
