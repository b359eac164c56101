WITH
-- include: geo
-- include: milestones
per AS (
    SELECT dt, sender_district_id, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(18,2)) AS order_amount
    FROM (SELECT DISTINCT dt, sender_district_id, waybill_id, amount FROM milestones WHERE milestone = 'picked_up')
    GROUP BY ALL
)
SELECT p.dt, p.sender_district_id, d.org_id, d.org_name, d.city_id, d.city_name, d.province_id, d.province_name,
       p.order_count, p.order_amount
FROM per p LEFT JOIN districts d ON d.district_id = p.sender_district_id
