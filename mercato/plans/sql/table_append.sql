SELECT * FROM s_market_orders
