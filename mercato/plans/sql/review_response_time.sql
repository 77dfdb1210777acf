SELECT review_score, count(*) AS n_reviews, count(review_answer_timestamp) AS n_answered,
       avg(date_diff('second', review_creation_date, review_answer_timestamp)) / 3600 AS mean_answer_hours,
       count(review_comment_message) AS n_with_message
FROM s_order_reviews GROUP BY review_score
