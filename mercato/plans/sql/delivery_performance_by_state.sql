SELECT geolocation_state, count(*) AS n_delivered,
       avg(customer_deliver_time) / 86400 AS mean_delivery_days,
       count(*) FILTER (WHERE gap_estimated_delivery > 0) AS n_late,
       avg(gap_estimated_delivery) / 86400 AS mean_gap_days
FROM {{order_lead_times}} lt WHERE customer_deliver_time IS NOT NULL
GROUP BY geolocation_state
