-- uses: semi_join_order_lines
SELECT order_id, list(
           struct_pack(order_item_sku, order_item_name, quantity := order_line_quantity,
               unit_price := order_line_amount)
           ORDER BY order_item_sku, order_item_name, order_line_quantity, order_line_amount
       ) AS order_items
FROM semi_join_order_lines GROUP BY order_id
