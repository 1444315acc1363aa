${distinct_feed}
