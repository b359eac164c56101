WITH trips AS (
    SELECT actual_distance, (actual_end_time - actual_start_time) // 1000 AS secs,
           CAST(make_timestamp(actual_end_time * 1000) AS DATE) AS dt
    FROM transport_task WHERE is_deleted = '0' AND actual_end_time IS NOT NULL
),
windows AS (SELECT unnest([1, 7, 30]) AS recent_days)
SELECT DATE '2025-07-01' AS dt, CAST(w.recent_days AS INTEGER) AS recent_days,
       count(t.dt) AS trans_finish_count,
       CAST(coalesce(sum(t.actual_distance), 0) AS DECIMAL(18,2)) AS trans_finish_distance,
       CAST(coalesce(sum(t.secs), 0) AS BIGINT) AS trans_finish_dur_sec
FROM windows w LEFT JOIN trips t
  ON t.dt BETWEEN DATE '2025-07-01' - (w.recent_days - 1) AND DATE '2025-07-01'
GROUP BY w.recent_days
