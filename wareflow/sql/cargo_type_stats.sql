WITH
-- include: geo
-- include: cargo
done AS (SELECT 1)
SELECT DATE '2025-07-01' AS dt, CAST(w.n AS INTEGER) AS recent_days, c.cargo_type,
       CAST(sum(c.order_count) AS BIGINT) AS order_count, CAST(sum(c.order_amount) AS DECIMAL(18,2)) AS order_amount
FROM windows w JOIN cargo_daily c ON c.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
GROUP BY w.n, c.cargo_type
