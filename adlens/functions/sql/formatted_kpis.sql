CASE WHEN impressions_total = 0 THEN '0%' ELSE (
    sign(clicks_total) * sign(impressions_total)
    * ((20000 * abs(clicks_total::HUGEINT) + abs(impressions_total))
        // (2 * abs(impressions_total::HUGEINT)))::DECIMAL(28, 0) * 0.01
) || '%' END AS ctr_percent,
CASE WHEN impressions_total = 0 THEN 0 ELSE
    sign(spend_total) * sign(impressions_total)
    * ((200000 * abs(spend_total::HUGEINT) + abs(impressions_total))
        // (2 * abs(impressions_total::HUGEINT)))::DECIMAL(28, 0) * 0.01
END::DECIMAL(21, 2) AS cpm_cents,
CASE WHEN clicks_total = 0 THEN 0 ELSE
    sign(spend_total) * sign(clicks_total)
    * ((200 * abs(spend_total::HUGEINT) + abs(clicks_total))
        // (2 * abs(clicks_total::HUGEINT)))::DECIMAL(28, 0) * 0.01
END::DECIMAL(21, 2) AS cpc_cents,
CASE WHEN spend_total = 0 THEN '0%' ELSE (
    sign(value_total - spend_total) * sign(spend_total)
    * ((20000 * abs((value_total - spend_total)::HUGEINT) + abs(spend_total))
        // (2 * abs(spend_total::HUGEINT)))::DECIMAL(28, 0) * 0.01
) || '%' END AS romi_percent
