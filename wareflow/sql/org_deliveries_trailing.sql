WITH
-- include: geo
-- include: milestones
-- include: pickups
done AS (SELECT 1)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days, p.receiver_district_id, max(p.org_id) AS org_id,
       max(p.city_id) AS city_id, max(p.province_id) AS province_id, CAST(sum(p.order_count) AS BIGINT) AS order_count
FROM windows w JOIN deliver_daily p ON p.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
WHERE w.n IN (7, 30) GROUP BY w.n, p.receiver_district_id
