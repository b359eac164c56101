registrations AS (
    SELECT user_id, CAST(timezone('UTC', min(create_time)) AS DATE) AS reg_dt
    FROM user_info GROUP BY user_id
),
logins AS (
    SELECT user_id, dt FROM (
        SELECT user_id, CAST(view_time + INTERVAL 8 HOUR AS DATE) AS dt,
               row_number() OVER (PARTITION BY session_id ORDER BY view_time, page_id) AS rn
        FROM views WHERE user_id IS NOT NULL)
    WHERE rn = 1
),
td AS (
    SELECT r.user_id, r.reg_dt AS login_date_first,
           greatest(r.reg_dt, coalesce(max(l.dt), r.reg_dt)) AS login_date_last,
           CASE WHEN count(l.dt) = 0 THEN 1 ELSE count(l.dt) END AS login_count_td
    FROM registrations r LEFT JOIN logins l ON l.user_id = r.user_id AND l.dt <= DATE '2025-07-01'
    WHERE r.reg_dt <= DATE '2025-07-01'
    GROUP BY r.user_id, r.reg_dt
)
