SELECT
    id AS campaign_id,
    unnest(if(region = 'GLOBAL', ['EMEA', 'AMER', 'APAC', 'LATAM'], [region])) AS match_region,
    name AS campaign_name, channel AS campaign_channel, region AS campaign_region,
    country AS campaign_country, discount_pct::DOUBLE AS campaign_discount_pct,
    budget_eur::DOUBLE AS campaign_budget_eur,
    target_revenue_eur::DOUBLE AS campaign_target_revenue_eur, status AS campaign_status,
    start_date AS campaign_start_date, end_date AS campaign_end_date,
    description AS campaign_description
FROM campaigns
