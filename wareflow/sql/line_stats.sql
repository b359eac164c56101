WITH
-- include: geo
names AS (SELECT line_id, min(line_name) AS line_name FROM transport_task WHERE is_deleted = '0' GROUP BY line_id)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days, t.line_id, n.line_name, count(*) AS trans_finish_count,
       CAST(sum(t.actual_distance) AS DECIMAL(18,2)) AS trans_finish_distance, CAST(sum(t.secs) AS BIGINT) AS trans_finish_dur_sec,
       CAST(sum(t.order_num) AS BIGINT) AS trans_finish_order_count
FROM windows w JOIN trips t ON t.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
LEFT JOIN names n ON n.line_id = t.line_id
WHERE w.n IN (7, 30)
GROUP BY w.n, t.line_id, n.line_name
