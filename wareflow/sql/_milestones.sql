mlive AS (
    SELECT *, try_strptime(replace(trim(update_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ut
    FROM waybill WHERE is_deleted = '0'
),
mnames AS (
    SELECT * FROM (VALUES ('paid'), ('picked_up'), ('dispatched'), ('transferred'), ('delivered'), ('signed'), ('cancelled')) t(m)
),
mtagged AS (
    SELECT n.m AS milestone, w.*
    FROM mlive w JOIN mnames n ON
        (n.m = 'paid' AND w.status NOT IN ('60010', '60999'))
        OR (n.m = 'picked_up' AND w.status NOT IN ('60010', '60020', '60999'))
        OR (n.m = 'dispatched' AND w.status NOT IN ('60010', '60020', '60030', '60040', '60999'))
        OR (n.m = 'transferred' AND w.status IN ('60060', '60070', '60080'))
        OR (n.m = 'delivered' AND w.status IN ('60070', '60080'))
        OR (n.m = 'signed' AND w.status = '60080')
        OR (n.m = 'cancelled' AND w.status = '60999')
    WHERE w.ut IS NOT NULL AND w.ut < TIMESTAMP '2025-07-02 00:00:00'
),
mfirst AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY milestone, waybill_id
                                     ORDER BY ut, status, payment_type NULLS FIRST, sender_district_id NULLS FIRST,
                                              receiver_district_id NULLS FIRST, amount NULLS FIRST) AS rn
        FROM mtagged)
    WHERE rn = 1
),
milestones AS (
    SELECT milestone, c.cargo_id, waybill_id, c.cargo_type, status, payment_type, sender_district_id,
           receiver_district_id, amount, ut AS milestone_time, CAST(ut AS DATE) AS dt
    FROM (SELECT *, unnest(cargo) AS c FROM mfirst)
)
