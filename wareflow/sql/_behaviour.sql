records AS (
    SELECT user_id, CAST(item AS BIGINT) AS sku_id, 'visit' AS kind, view_time AS t,
           CAST(NULL AS DECIMAL(16,2)) AS amount
    FROM views
    WHERE page_id = 'good_detail' AND user_id IS NOT NULL AND regexp_full_match(item, '-?[0-9]{1,18}')
      AND view_time >= TIMESTAMP '2025-06-24 00:00:00' AND view_time < TIMESTAMP '2025-07-02 00:00:00'
    UNION ALL
    SELECT DISTINCT ON (fav_id) user_id, sku_id, 'fav', timezone('UTC', create_time), NULL
    FROM favor_info
    WHERE is_cancel = '0' AND user_id IS NOT NULL
      AND timezone('UTC', create_time) >= TIMESTAMP '2025-06-24 00:00:00'
      AND timezone('UTC', create_time) < TIMESTAMP '2025-07-02 00:00:00'
    UNION ALL
    SELECT user_id, sku_id, 'pay', callback_time, split_payment_amount
    FROM paid_lines
    WHERE user_id IS NOT NULL AND callback_time >= TIMESTAMP '2025-06-24 00:00:00'
      AND callback_time < TIMESTAMP '2025-07-02 00:00:00'
),
behaviour AS (
    SELECT user_id, sku_id, count(*) FILTER (WHERE kind = 'visit') AS visit_count,
           count(*) FILTER (WHERE kind = 'fav') AS fav_count,
           count(*) FILTER (WHERE kind = 'pay') AS pay_count,
           CAST(coalesce(sum(amount) FILTER (WHERE kind = 'pay'), 0) AS DECIMAL(18,2)) AS pay_amount,
           min(t) FILTER (WHERE kind = 'visit') AS first_visit_time,
           max(t) FILTER (WHERE kind = 'pay') AS last_pay_time
    FROM records GROUP BY user_id, sku_id
)
