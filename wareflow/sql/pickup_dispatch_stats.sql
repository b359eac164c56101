WITH
-- include: waybills
windows AS (SELECT unnest([1, 7, 30]) AS n)
SELECT DATE '2025-07-01' AS dt, CAST(n AS INTEGER) AS recent_days,
       count(f.waybill_id) FILTER (WHERE f.milestone = 'picked_up') AS receive_order_count,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.milestone = 'picked_up'), 0) AS DECIMAL(18,2)) AS receive_order_amount,
       count(f.waybill_id) FILTER (WHERE f.milestone = 'dispatched') AS dispatch_order_count,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.milestone = 'dispatched'), 0) AS DECIMAL(18,2)) AS dispatch_order_amount
FROM windows w LEFT JOIN firsts f
  ON f.dt BETWEEN DATE '2025-07-01' - (w.n - 1) AND DATE '2025-07-01'
GROUP BY n
