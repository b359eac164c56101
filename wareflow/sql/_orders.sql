headers AS (
    SELECT order_id, user_id, province_id
    FROM (SELECT order_id, user_id, province_id,
                 row_number() OVER (PARTITION BY order_id
                                    ORDER BY operate_time DESC NULLS LAST, order_status DESC, user_id DESC NULLS LAST, province_id DESC NULLS LAST, total_amount DESC NULLS LAST, activity_reduce_amount DESC NULLS LAST, coupon_reduce_amount DESC NULLS LAST, original_total_amount DESC NULLS LAST, create_time DESC NULLS LAST) AS rn
          FROM order_info)
    WHERE rn = 1
),
lines AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY dt) AS rn FROM order_detail)
    WHERE rn = 1
),
order_lines AS (
    SELECT l.detail_id, l.order_id, h.user_id, h.province_id, l.sku_id, l.sku_num, l.order_price,
           CAST(l.sku_num * l.order_price AS DECIMAL(18,2)) AS split_original_amount,
           CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
           CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
           l.split_total_amount, l.activity_id, l.activity_rule_id, l.coupon_id,
           timezone('UTC', l.create_time) AS create_time,
           CAST(timezone('UTC', l.create_time) AS DATE) AS dt
    FROM lines l LEFT JOIN headers h USING (order_id)
),
pays AS (
    SELECT order_id, payment_type, callback_time
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY callback_time, payment_id) AS rn
          FROM payment_info
          WHERE payment_status = '1602' AND callback_time IS NOT NULL)
    WHERE rn = 1
),
paid_lines AS (
    SELECT l.detail_id, l.order_id, h.user_id, h.province_id, l.sku_id, l.sku_num, p.payment_type,
           timezone('UTC', p.callback_time) AS callback_time,
           CAST(l.split_total_amount + coalesce(l.split_activity_amount, 0)
                + coalesce(l.split_coupon_amount, 0) AS DECIMAL(18,2)) AS split_original_amount,
           CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
           CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
           l.split_total_amount AS split_payment_amount,
           CAST(timezone('UTC', p.callback_time) AS DATE) AS dt
    FROM lines l JOIN pays p USING (order_id) LEFT JOIN headers h USING (order_id)
)
