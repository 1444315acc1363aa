WITH totals (report, n_rows, spend) AS (
    SELECT 'recent_cpc', count(*), sum(spend)
    FROM (${recent_cpc})
    UNION ALL
    SELECT 'recent_cpc_guarded', count(*), sum(spend)
    FROM (${recent_cpc_guarded})
    UNION ALL
    SELECT 'daily_campaign_kpis', count(*), sum(total_spend)
    FROM (${daily_campaign_kpis})
    UNION ALL
    SELECT 'top_campaign_by_romi', count(*), sum(total_spend)
    FROM (${top_campaign_by_romi})
    UNION ALL
    SELECT 'daily_source_totals', count(*), sum(total_spend)
    FROM (${daily_source_totals})
    UNION ALL
    SELECT 'adset_source_detail', count(*), sum(total_spend)
    FROM (${adset_source_detail})
    UNION ALL
    SELECT 'top_adset_in_top_campaign', count(*), sum(adset_spend)
    FROM (${top_adset_in_top_campaign})
    UNION ALL
    SELECT 'utm_kpis', count(*), sum(spend_total)
    FROM (${utm_kpis})
    UNION ALL
    SELECT 'utm_kpis_decoded', count(*), sum(spend_total)
    FROM (${utm_kpis_decoded})
    UNION ALL
    SELECT 'utm_kpis_month_labelled', count(*), sum(spend_total)
    FROM (${utm_kpis_month_labelled})
)
SELECT report, n_rows, coalesce(spend, 0)::BIGINT AS spend_sum FROM totals
