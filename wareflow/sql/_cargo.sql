clive AS (
    SELECT *, strptime(replace(trim(update_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ut
    FROM waybill WHERE is_deleted = '0' AND update_time IS NOT NULL
),
clatest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY waybill_id ORDER BY ut DESC, status DESC) AS rn
        FROM clive WHERE ut < TIMESTAMP '2025-07-02 00:00:00')
    WHERE rn = 1
),
cargo_lines AS (
    SELECT waybill_id, amount, sender_district_id, sender_city_id, c.cargo_type AS cargo_type,
           CAST(try_strptime(replace(trim(c.create_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS DATE) AS dt
    FROM (SELECT *, unnest(cargo) AS c FROM clatest)
),
cargo_daily AS (
    SELECT l.dt, l.sender_district_id, d.org_id, d.org_name, l.city_id, g.area_name AS city_name,
           l.cargo_type, l.order_count, l.order_amount
    FROM (SELECT dt, sender_district_id, cargo_type, count(*) AS order_count,
                 CAST(sum(amount) AS DECIMAL(18,2)) AS order_amount, max(sender_city_id) AS city_id
          FROM (SELECT DISTINCT dt, sender_district_id, cargo_type, waybill_id, amount, sender_city_id FROM cargo_lines)
          GROUP BY dt, sender_district_id, cargo_type) l
    LEFT JOIN districts d ON d.district_id = l.sender_district_id
    LEFT JOIN geo_area g ON g.area_id = l.city_id
)
