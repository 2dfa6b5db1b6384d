-- uses: build_line_items
SELECT order_id,
       list(item ORDER BY item.order_item_sku, item.order_item_name, item.quantity, item.unit_price) AS order_items
FROM build_line_items GROUP BY order_id
