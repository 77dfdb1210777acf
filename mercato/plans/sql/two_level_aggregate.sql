SELECT * FROM {{customer_spending}} cs
