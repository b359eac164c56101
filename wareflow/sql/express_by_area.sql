WITH
-- include: geo
-- include: milestones
-- include: pickups
levels AS (SELECT * FROM (VALUES ('province'), ('city'), ('org')) t(level)),
src AS (
    SELECT dt, 'pick' AS kind, province_id, city_id, org_id, order_count AS c, order_amount AS a FROM pick_daily
    UNION ALL
    SELECT dt, 'deliver', province_id, city_id, org_id, order_count, NULL FROM deliver_daily
    UNION ALL
    SELECT dt, 'sort', province_id, city_id, org_id, sort_count, NULL FROM sort_daily
),
rows AS (
    SELECT w.n, l.level, CASE l.level WHEN 'province' THEN s.province_id WHEN 'city' THEN s.city_id ELSE s.org_id END AS area_id,
           s.kind, s.c, s.a
    FROM src s JOIN windows w ON s.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
    CROSS JOIN levels l
),
agg AS (
    SELECT n, level, area_id,
           CAST(sum(c) FILTER (WHERE kind = 'pick') AS BIGINT) AS receive_order_count,
           CAST(sum(a) FILTER (WHERE kind = 'pick') AS DECIMAL(18,2)) AS receive_order_amount,
           CAST(sum(c) FILTER (WHERE kind = 'deliver') AS BIGINT) AS deliver_suc_count,
           CAST(sum(c) FILTER (WHERE kind = 'sort') AS BIGINT) AS sort_count
    FROM rows GROUP BY n, level, area_id
)
SELECT DATE '2025-07-01' AS dt, CAST(a.n AS INTEGER) AS recent_days, a.level, a.area_id,
       CASE WHEN a.level = 'org' THEN (SELECT min(g.org_name) FROM geo_area g WHERE g.org_id = a.area_id)
            ELSE (SELECT min(g.area_name) FROM geo_area g WHERE g.area_id = a.area_id) END AS area_name,
       a.receive_order_count, a.receive_order_amount, a.deliver_suc_count, a.sort_count
FROM agg a
