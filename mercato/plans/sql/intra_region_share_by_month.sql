SELECT date_truncated, count(*) AS n_items,
       count(*) FILTER (WHERE intra_inter_region = 'intra') AS n_intra, sum(price) AS revenue,
       coalesce(sum(price) FILTER (WHERE intra_inter_region = 'intra'), 0) AS revenue_intra,
       count(*) FILTER (WHERE intra_inter_region = 'intra') / count(*) AS intra_share
FROM {{regional_flows}} rf GROUP BY date_truncated
