SELECT p.product_id, p.product_description_lenght, p.product_photos_qty,
       CAST(coalesce(n.nb_order, 0) AS BIGINT) AS nb_order
FROM s_products p
LEFT JOIN (SELECT product_id, count(*) AS nb_order FROM s_order_items GROUP BY product_id) n USING (product_id)
ORDER BY nb_order DESC, product_id
