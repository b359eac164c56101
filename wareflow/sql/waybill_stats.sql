WITH
-- include: geo
-- include: cargo
done AS (SELECT 1)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days,
       CAST(coalesce(sum(c.order_count), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(c.order_amount), 0) AS DECIMAL(18,2)) AS order_amount
FROM windows w LEFT JOIN cargo_daily c ON c.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
GROUP BY w.n
