SELECT * FROM s_products
WHERE product_category_name IS NOT NULL AND product_name_lenght IS NOT NULL
  AND product_description_lenght IS NOT NULL AND product_photos_qty IS NOT NULL
  AND product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
  AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
