WITH
-- include: geo
-- include: milestones
per AS (
    SELECT dt, receiver_district_id, count(DISTINCT waybill_id) AS order_count
    FROM milestones WHERE milestone = 'delivered' GROUP BY ALL
)
SELECT p.dt, p.receiver_district_id, d.org_id, d.org_name, d.city_id, d.city_name, d.province_id,
       d.province_name, p.order_count
FROM per p LEFT JOIN districts d ON d.district_id = p.receiver_district_id
