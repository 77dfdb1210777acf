SELECT * FROM s_order_reviews WHERE review_comment_message IS NOT NULL
