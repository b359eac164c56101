session_views AS (SELECT session_id, dt, count(*) AS n FROM views GROUP BY session_id, dt),
sku_visits AS (
    SELECT v.dt, CAST(v.item AS BIGINT) AS sku_id, v.device_id, v.user_id, v.session_id, v.during_time,
           v.channel, s.n = 1 AS is_bounce
    FROM views v JOIN session_views s USING (session_id, dt)
    WHERE v.page_id = 'good_detail' AND v.item_type = 'sku_id' AND regexp_full_match(v.item, '-?[0-9]{1,18}')
)
