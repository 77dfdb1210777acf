SELECT seller_id, count(*) AS n_items, count(DISTINCT customer_state) AS n_states,
       count(DISTINCT customer_region) AS n_regions,
       avg(CASE WHEN intra_inter_region = 'inter' THEN 1 ELSE 0 END) AS inter_share
FROM {{regional_flows}} f GROUP BY seller_id
