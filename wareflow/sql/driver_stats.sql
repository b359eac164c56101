WITH
-- include: geo
credits AS (
    SELECT dt, driver1_emp_id AS driver_emp_id, is_late,
           CAST(CASE WHEN driver2_emp_id IS NULL THEN 1 ELSE 0.5 END AS DECIMAL(3,2)) AS share, actual_distance, secs
    FROM trips
    UNION ALL
    SELECT dt, driver2_emp_id, is_late, CAST(0.5 AS DECIMAL(3,2)), actual_distance, secs FROM trips WHERE driver2_emp_id IS NOT NULL
)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days, c.driver_emp_id, count(*) AS trans_finish_count,
       CAST(sum(c.actual_distance * c.share) AS DECIMAL(18,2)) AS trans_finish_distance,
       CAST(sum(c.secs * c.share) AS DECIMAL(18,1)) AS trans_finish_dur_sec,
       CAST(CAST((CAST(sum(c.actual_distance * c.share) * 10000 AS HUGEINT) * 2 + 100 * count(*)) // (200 * count(*)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS avg_trans_finish_distance,
       CAST(trunc(sum(c.secs * c.share) / count(*)) AS BIGINT) AS avg_trans_finish_dur_sec,
       count(*) FILTER (WHERE c.is_late) AS trans_finish_late_count
FROM windows w JOIN credits c ON c.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
WHERE w.n IN (7, 30)
GROUP BY w.n, c.driver_emp_id
