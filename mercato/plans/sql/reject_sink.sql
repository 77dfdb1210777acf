SELECT * FROM d_order_items EXCEPT ALL SELECT * FROM s_order_items
