WITH
-- include: geo
-- include: cargo
o AS (
    SELECT w.n, c.city_id, CAST(sum(c.order_count) AS BIGINT) AS order_count,
           CAST(sum(c.order_amount) AS DECIMAL(18,2)) AS order_amount
    FROM windows w JOIN cargo_daily c ON c.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
    GROUP BY w.n, c.city_id
),
t AS (
    SELECT w.n, g.city_id, count(*) AS trans_finish_count,
           CAST(sum(t.actual_distance) AS DECIMAL(18,2)) AS trans_finish_distance,
           CAST(sum(t.secs) AS BIGINT) AS trans_finish_dur_sec
    FROM windows w JOIN trips t ON t.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
    LEFT JOIN orgs g ON g.org_id = t.start_org_id
    GROUP BY w.n, g.city_id
),
keys AS (SELECT DISTINCT n, city_id FROM (SELECT n, city_id FROM o UNION ALL SELECT n, city_id FROM t))
SELECT DATE '2025-07-01' AS dt, CAST(k.n AS INTEGER) AS recent_days, k.city_id, a.area_name AS city_name,
       o.order_count, o.order_amount, t.trans_finish_count, t.trans_finish_distance, t.trans_finish_dur_sec,
       CAST(round(t.trans_finish_distance / t.trans_finish_count, 2) AS DECIMAL(16,2)) AS avg_trans_finish_distance,
       CAST(trunc(t.trans_finish_dur_sec / t.trans_finish_count) AS BIGINT) AS avg_trans_finish_dur_sec
FROM keys k
LEFT JOIN o ON o.n = k.n AND o.city_id IS NOT DISTINCT FROM k.city_id
LEFT JOIN t ON t.n = k.n AND t.city_id IS NOT DISTINCT FROM k.city_id
LEFT JOIN geo_area a ON a.area_id = k.city_id
