skus AS (
    SELECT sku_id, regexp_replace(sku_name, '^\s+|\s+$', '', 'g') AS sku_name, spu_id, price,
           category1_id, category1_name, category2_id, category2_name, category3_id, category3_name,
           tm_id, regexp_replace(tm_name, '^\s+|\s+$', '', 'g') AS tm_name, tag, certified_new,
           CAST(timezone('UTC', create_time) AS DATE) AS listing_date
    FROM sku_info
)
