WITH
o AS (SELECT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
      FROM s_market_orders o JOIN s_customers c USING (customer_id)
      WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'),
f AS (SELECT person, min(month) AS cohort_month FROM o GROUP BY person)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, o.month) AS INTEGER) AS month_offset,
       count(DISTINCT o.person) AS n_people
FROM o JOIN f USING (person) GROUP BY 1, 2
