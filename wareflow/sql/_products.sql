psales AS (
    SELECT sku_id, sum(sku_num) AS units, sum(split_payment_amount) AS amount
    FROM paid_lines WHERE dt <= DATE '2025-07-01' GROUP BY sku_id
),
products AS (
    SELECT s.sku_id, s.sku_name AS title, s.tag, s.certified_new, s.category1_id, s.price, s.listing_date,
           CAST(DATE '2025-07-01' - s.listing_date AS INTEGER) AS age,
           CAST(coalesce(x.units, 0) AS BIGINT) AS units,
           CAST(coalesce(x.amount, 0) AS DECIMAL(18,2)) AS amount
    FROM skus s LEFT JOIN psales x USING (sku_id)
)
