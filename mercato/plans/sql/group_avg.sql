SELECT order_id, avg(review_score) AS score_moy FROM s_order_reviews GROUP BY order_id
