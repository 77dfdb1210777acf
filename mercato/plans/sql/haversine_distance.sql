SELECT order_id, order_item_id, distance * 1000 AS metres FROM {{item_details}} d
