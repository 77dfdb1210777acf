WITH categories AS (
  SELECT DISTINCT i.order_id, p.product_category_name
  FROM s_order_items i LEFT JOIN s_products p USING (product_id)),
words AS (
  SELECT order_id, review_score, unnest(list_distinct(regexp_extract_all(
           lower(strip_accents(review_comment_message)), '[a-z]+'))) AS word
  FROM s_order_reviews WHERE review_comment_message IS NOT NULL)
SELECT product_category_name, word, count(*) AS n_reviews, avg(review_score) AS mean_score
FROM words JOIN categories USING (order_id) GROUP BY ALL
