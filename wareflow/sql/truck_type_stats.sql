WITH
-- include: geo
done AS (SELECT 1)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days, t.truck_type, count(*) AS trans_finish_count,
       CAST(sum(t.actual_distance) AS DECIMAL(18,2)) AS trans_finish_distance, CAST(sum(t.secs) AS BIGINT) AS trans_finish_dur_sec,
       CAST(round(sum(t.actual_distance) / count(*), 2) AS DECIMAL(16,2)) AS avg_trans_finish_distance,
       CAST(trunc(sum(t.secs) / count(*)) AS BIGINT) AS avg_trans_finish_dur_sec
FROM windows w JOIN trips t ON t.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
WHERE w.n IN (7, 30)
GROUP BY w.n, t.truck_type
