WITH
-- include: geo
-- include: milestones
delivered AS (SELECT DISTINCT dt, waybill_id FROM milestones WHERE milestone = 'delivered'),
sorts AS (
    SELECT CAST(make_timestamp(sort_time * 1000) AS DATE) AS dt
    FROM (SELECT DISTINCT * FROM hub_bound) WHERE sort_time IS NOT NULL
)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days,
       (SELECT count(DISTINCT waybill_id) FROM delivered d WHERE d.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01') AS deliver_suc_count,
       (SELECT count(*) FROM sorts s WHERE s.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01') AS sort_count
FROM windows w
