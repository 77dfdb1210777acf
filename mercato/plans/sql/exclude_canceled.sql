SELECT * FROM s_market_orders WHERE order_status IS NOT NULL AND order_status <> 'canceled'
