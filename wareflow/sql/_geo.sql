orgs AS (
    SELECT o.org_id, o.org_name, o.org_level, o.area_id AS region_id, o.city_id,
           c.area_name AS city_name, c.parent_id AS province_id, p.area_name AS province_name
    FROM (SELECT *, CASE WHEN org_level = 1 THEN area_id ELSE parent_id END AS city_id
          FROM geo_area WHERE org_id IS NOT NULL AND is_deleted = '0') o
    LEFT JOIN geo_area c ON c.area_id = o.city_id
    LEFT JOIN geo_area p ON p.area_id = c.parent_id
),
districts AS (
    SELECT d.area_id AS district_id, s.org_id, s.org_name, d.parent_id AS city_id, c.area_name AS city_name,
           c.parent_id AS province_id, p.area_name AS province_name
    FROM geo_area d
    LEFT JOIN (SELECT region_id, arg_min(org_id, org_id) AS org_id, arg_min(org_name, org_id) AS org_name
               FROM orgs WHERE org_level = 2 GROUP BY region_id) s ON s.region_id = d.area_id
    LEFT JOIN geo_area c ON c.area_id = d.parent_id
    LEFT JOIN geo_area p ON p.area_id = c.parent_id
),
trips AS (
    SELECT task_id, shift_id, line_id, start_org_id, driver1_emp_id, driver2_emp_id, truck_id, truck_type,
           order_num, actual_distance, (actual_end_time - actual_start_time) // 1000 AS secs,
           make_timestamp(actual_end_time * 1000) > make_timestamp(actual_start_time * 1000) + to_minutes(estimated_minutes) AS is_late,
           CAST(make_timestamp(actual_end_time * 1000) AS DATE) AS dt
    FROM transport_task WHERE is_deleted = '0' AND actual_end_time IS NOT NULL
),
windows AS (SELECT unnest([1, 7, 30]) AS n)
