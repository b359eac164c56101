wlive AS (
    SELECT *, try_strptime(replace(trim(update_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ut
    FROM waybill WHERE is_deleted = '0'
),
wrows AS (
    SELECT * FROM wlive WHERE ut IS NOT NULL AND ut < TIMESTAMP '2025-07-02 00:00:00'
),
milestone_sets AS (
    SELECT * FROM (VALUES ('picked_up'), ('dispatched'), ('delivered'), ('transferred')) t(m)
),
reached AS (
    SELECT m.m AS milestone, w.waybill_id, w.ut, w.status, w.amount, w.sender_district_id,
           w.receiver_district_id,
           row_number() OVER (PARTITION BY m.m, w.waybill_id ORDER BY w.ut, w.status) AS rn
    FROM wrows w JOIN milestone_sets m ON
        (m.m = 'picked_up' AND w.status NOT IN ('60010', '60020', '60999'))
        OR (m.m = 'dispatched' AND w.status NOT IN ('60010', '60020', '60030', '60040', '60999'))
        OR (m.m = 'transferred' AND w.status IN ('60060', '60070', '60080'))
        OR (m.m = 'delivered' AND w.status IN ('60070', '60080'))
),
firsts AS (
    SELECT milestone, waybill_id, CAST(ut AS DATE) AS dt, amount, sender_district_id,
           receiver_district_id
    FROM reached WHERE rn = 1
)
