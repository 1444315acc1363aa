SELECT * FROM facebook_ads_restated
QUALIFY row_number() OVER (
    PARTITION BY ad_date, campaign_id, adset_id, url_parameters
    ORDER BY restated_at DESC, restatement_id DESC
) = 1
