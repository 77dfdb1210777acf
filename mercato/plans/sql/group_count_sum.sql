SELECT product_id, count(*) AS n_rows, count(seller_id) AS n_sellers, sum(price) AS price
FROM s_order_items GROUP BY product_id
