SELECT order_id,
       struct_pack(order_item_sku, order_item_name, quantity := order_line_quantity,
           unit_price := order_line_amount) AS item
FROM order_line
