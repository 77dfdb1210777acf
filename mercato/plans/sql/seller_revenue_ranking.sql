SELECT seller_state, seller_id, CAST(rk AS INTEGER) AS rank, n_items, n_orders, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS rk
  FROM (SELECT seller_state, seller_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
               sum(price) AS revenue
        FROM {{regional_flows}} rf WHERE seller_state IS NOT NULL GROUP BY seller_state, seller_id))
WHERE rk <= 5
