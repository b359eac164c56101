pick_daily AS (
    SELECT p.dt, p.sender_district_id, d.org_id, d.org_name, d.city_id, d.city_name, d.province_id, d.province_name,
           p.order_count, p.order_amount
    FROM (SELECT dt, sender_district_id, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(18,2)) AS order_amount
          FROM (SELECT DISTINCT dt, sender_district_id, waybill_id, amount FROM milestones WHERE milestone = 'picked_up')
          GROUP BY ALL) p
    LEFT JOIN districts d ON d.district_id = p.sender_district_id
),
deliver_daily AS (
    SELECT p.dt, p.receiver_district_id, d.org_id, d.org_name, d.city_id, d.city_name, d.province_id, d.province_name,
           p.order_count
    FROM (SELECT dt, receiver_district_id, count(DISTINCT waybill_id) AS order_count
          FROM milestones WHERE milestone = 'delivered' GROUP BY ALL) p
    LEFT JOIN districts d ON d.district_id = p.receiver_district_id
),
sort_daily AS (
    SELECT s.dt, s.org_id, g.org_name, g.city_id, g.city_name, g.province_id, g.province_name, s.sort_count
    FROM (SELECT CAST(make_timestamp(sort_time * 1000) AS DATE) AS dt, org_id, count(*) AS sort_count
          FROM (SELECT DISTINCT * FROM hub_bound) WHERE sort_time IS NOT NULL GROUP BY ALL) s
    LEFT JOIN orgs g ON g.org_id = s.org_id
)
