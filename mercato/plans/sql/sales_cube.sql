WITH sales AS MATERIALIZED (
  SELECT s.*, c.customer_unique_id AS person, CAST(round(s.price * 100) AS BIGINT) AS cents
  FROM {{regional_sales}} s JOIN s_customers c USING (customer_id)),
levels AS (
  SELECT * FROM (VALUES ('all'), ('region'), ('state')) p(place_level),
                (VALUES (false), (true)) c(by_category), (VALUES (false), (true)) m(by_month))
SELECT place_level, by_category, by_month,
       CASE WHEN place_level <> 'all' THEN s.region END AS region,
       CASE WHEN place_level = 'state' THEN s.abbreviation END AS abbreviation,
       CASE WHEN by_category THEN s.product_category_name END AS product_category_name,
       CASE WHEN by_month THEN s.date_truncated END AS date_truncated,
       count(*) AS n_items, count(DISTINCT order_id) AS n_orders, count(DISTINCT person) AS n_buyers,
       CAST(sum(cents) AS BIGINT) AS revenue_cents
FROM levels, sales s GROUP BY ALL
