SELECT DISTINCT product_key, product, sub_product, product_group, display_order
FROM facts
WHERE product IS NOT NULL
