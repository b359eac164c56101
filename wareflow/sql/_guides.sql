visits AS (
    SELECT user_id, CAST(item AS BIGINT) AS sku_id, view_time,
           floor(epoch_ms(view_time) / 1000) AS s
    FROM views
    WHERE page_id = 'good_detail' AND user_id IS NOT NULL AND regexp_full_match(item, '-?[0-9]{1,18}')
      AND view_time >= TIMESTAMP '2025-06-24 00:00:00' AND view_time < TIMESTAMP '2025-07-02 00:00:00'
),
steps AS (
    SELECT user_id, sku_id, s,
           lead(sku_id) OVER (PARTITION BY user_id ORDER BY view_time, sku_id) AS next_sku_id,
           lead(s) OVER (PARTITION BY user_id ORDER BY view_time, sku_id) AS next_s
    FROM visits
),
edges AS (
    SELECT DISTINCT user_id, sku_id, next_sku_id FROM steps
    WHERE next_sku_id IS NOT NULL AND next_sku_id <> sku_id AND next_s - s <= 3600
),
outcomes AS (
    SELECT e.*, b.fav_count, b.pay_count, b.pay_amount
    FROM edges e LEFT JOIN behaviour b ON b.user_id = e.user_id AND b.sku_id = e.next_sku_id
),
guides AS (
    SELECT sku_id, count(DISTINCT user_id) AS guided_user_count,
           count(*) FILTER (WHERE fav_count > 0) AS next_fav_count,
           count(*) FILTER (WHERE pay_count > 0) AS next_pay_count,
           CAST(coalesce(sum(pay_amount) FILTER (WHERE pay_count > 0), 0) AS DECIMAL(18,2)) AS next_pay_amount
    FROM outcomes GROUP BY sku_id
    ORDER BY guided_user_count DESC, sku_id
    LIMIT 10
)
