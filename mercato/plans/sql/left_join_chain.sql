SELECT o.order_id, o.customer_id, c.customer_zip_code_prefix, g.geolocation_state AS state, b.region
FROM s_market_orders o
LEFT JOIN s_customers c USING (customer_id)
LEFT JOIN s_geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN s_brazil_states b ON b.abbreviation = g.geolocation_state
