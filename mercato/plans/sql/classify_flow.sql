WITH places AS (
  SELECT g.geolocation_zip_code_prefix AS zip, g.geolocation_state AS state, b.region
  FROM s_geolocation g LEFT JOIN s_brazil_states b ON b.abbreviation = g.geolocation_state)
SELECT i.order_id, i.order_item_id,
       CASE WHEN cp.region = sp.region THEN 'intra' ELSE 'inter' END AS intra_inter_region
FROM s_order_items i
JOIN s_market_orders o USING (order_id)
LEFT JOIN s_customers c ON c.customer_id = o.customer_id
LEFT JOIN places cp ON cp.zip = c.customer_zip_code_prefix
LEFT JOIN s_sellers s ON s.seller_id = i.seller_id
LEFT JOIN places sp ON sp.zip = s.seller_zip_code_prefix
