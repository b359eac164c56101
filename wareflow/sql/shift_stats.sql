WITH trips AS (
    SELECT shift_id, actual_distance, order_num, (actual_end_time - actual_start_time) // 1000 AS secs,
           CAST(make_timestamp(actual_end_time * 1000) AS DATE) AS dt
    FROM transport_task WHERE is_deleted = '0' AND actual_end_time IS NOT NULL
),
windows AS (SELECT unnest([7, 30]) AS n)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days, t.shift_id,
       count(*) AS trans_finish_count, CAST(sum(t.actual_distance) AS DECIMAL(18,2)) AS trans_finish_distance,
       CAST(sum(t.secs) AS BIGINT) AS trans_finish_dur_sec, CAST(sum(t.order_num) AS BIGINT) AS trans_finish_order_count
FROM trips t JOIN windows w ON t.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
GROUP BY w.n, t.shift_id
