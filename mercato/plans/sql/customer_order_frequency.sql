SELECT nb_order, count(*) AS n_people, sum(total_sum) AS total_sum
FROM {{customer_spending}} cs GROUP BY nb_order
