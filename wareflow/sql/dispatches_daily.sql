WITH live AS (
    SELECT waybill_id, status, amount,
           try_strptime(replace(trim(update_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ut
    FROM waybill WHERE is_deleted = '0'
),
reached AS (
    SELECT waybill_id, min(ut) AS ut
    FROM live
    WHERE ut IS NOT NULL AND ut < TIMESTAMP '2025-07-02 00:00:00'
      AND status NOT IN ('60010', '60020', '60030', '60040', '60999')
    GROUP BY waybill_id
),
firsts AS (
    SELECT DISTINCT r.waybill_id, CAST(r.ut AS DATE) AS dt, l.amount
    FROM reached r JOIN live l ON l.waybill_id = r.waybill_id AND l.ut = r.ut
      AND l.status NOT IN ('60010', '60020', '60030', '60040', '60999')
)
SELECT dt, count(DISTINCT waybill_id) AS order_count, CAST(sum(amount) AS DECIMAL(18,2)) AS order_amount
FROM firsts GROUP BY dt
