WITH orgs AS (
    SELECT org_id, org_name, CAST(org_level AS INTEGER) AS org_level, area_id AS region_id,
           area_name AS region_name, org_parent_id AS parent_org_id,
           CASE WHEN org_level = 1 THEN area_id ELSE parent_id END AS city_id
    FROM geo_area WHERE org_id IS NOT NULL AND is_deleted = '0'
)
SELECT o.org_id, o.org_name, o.org_level, o.region_id, o.region_name, o.city_id,
       c.area_name AS city_name, c.parent_id AS province_id, p.area_name AS province_name,
       o.parent_org_id,
       (SELECT min(g.org_name) FROM geo_area g WHERE g.org_id = o.parent_org_id) AS parent_org_name
FROM orgs o
LEFT JOIN geo_area c ON c.area_id = o.city_id
LEFT JOIN geo_area p ON p.area_id = c.parent_id
