usod AS (
    SELECT o.dt, o.user_id, o.sku_id, s.tm_id, s.category3_id, count(*) AS order_count_1d,
           sum(o.sku_num) AS order_num_1d, sum(o.split_original_amount) AS order_original_amount_1d,
           sum(o.split_activity_amount) AS activity_reduce_amount_1d,
           sum(o.split_coupon_amount) AS coupon_reduce_amount_1d,
           sum(o.split_total_amount) AS order_total_amount_1d
    FROM order_lines o LEFT JOIN skus s USING (sku_id)
    GROUP BY o.dt, o.user_id, o.sku_id, s.tm_id, s.category3_id
)
