WITH
i AS (SELECT order_id, sum(CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT)) AS items_cents,
             count(*) AS n_items FROM s_order_items GROUP BY order_id),
p AS (SELECT order_id, sum(CAST(round(payment_value * 100) AS BIGINT)) AS paid_cents,
             count(*) AS n_payments FROM s_order_payments GROUP BY order_id)
SELECT order_id, CAST(coalesce(items_cents, 0) AS BIGINT) AS items_cents,
       CAST(coalesce(paid_cents, 0) AS BIGINT) AS paid_cents,
       coalesce(n_items, 0) AS n_items, coalesce(n_payments, 0) AS n_payments
FROM i FULL JOIN p USING (order_id)
WHERE coalesce(items_cents, 0) <> coalesce(paid_cents, 0)
