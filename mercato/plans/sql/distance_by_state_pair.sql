SELECT sg.geolocation_state AS seller_state, cg.geolocation_state AS customer_state,
       count(*) AS n_items, avg(distance) AS mean_km, max(distance) AS max_km,
       avg(freight_value) AS mean_freight
FROM {{item_details}} d
LEFT JOIN s_geolocation sg ON sg.geolocation_zip_code_prefix = d.seller_zip_code_prefix
LEFT JOIN s_geolocation cg ON cg.geolocation_zip_code_prefix = d.customer_zip_code_prefix
WHERE distance IS NOT NULL
GROUP BY sg.geolocation_state, cg.geolocation_state
