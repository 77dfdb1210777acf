SELECT order_id, min(review_creation_date) AS first_review, max(review_creation_date) AS last_review
FROM s_order_reviews GROUP BY order_id
