-- uses: orders_enriched, order_campaigns
SELECT *, campaign_id IS NOT NULL AS in_campaign
FROM orders_enriched LEFT JOIN order_campaigns USING (order_id)
