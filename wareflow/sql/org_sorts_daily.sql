WITH
-- include: geo
sorts AS (
    SELECT CAST(make_timestamp(sort_time * 1000) AS DATE) AS dt, org_id, count(*) AS sort_count
    FROM (SELECT DISTINCT * FROM hub_bound) WHERE sort_time IS NOT NULL GROUP BY ALL
)
SELECT s.dt, s.org_id, g.org_name, g.city_id, g.city_name, g.province_id, g.province_name, s.sort_count
FROM sorts s LEFT JOIN orgs g ON g.org_id = s.org_id
