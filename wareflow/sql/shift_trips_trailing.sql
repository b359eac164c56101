WITH
-- include: geo
done AS (SELECT 1)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days, t.shift_id, t.line_id, t.start_org_id,
       g.city_id, t.driver1_emp_id, t.driver2_emp_id, t.truck_id, min(t.truck_type) AS truck_type,
       count(*) AS trans_finish_count, CAST(sum(t.actual_distance) AS DECIMAL(18,2)) AS trans_finish_distance,
       CAST(sum(t.secs) AS BIGINT) AS trans_finish_dur_sec, CAST(sum(t.order_num) AS BIGINT) AS trans_finish_order_count,
       count(*) FILTER (WHERE t.is_late) AS trans_finish_delay_count
FROM windows w JOIN trips t ON t.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
LEFT JOIN orgs g ON g.org_id = t.start_org_id
WHERE w.n IN (7, 30)
GROUP BY w.n, t.shift_id, t.line_id, t.start_org_id, g.city_id, t.driver1_emp_id, t.driver2_emp_id, t.truck_id
