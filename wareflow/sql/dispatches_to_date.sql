WITH
-- include: milestones
d AS (SELECT DISTINCT dt, waybill_id, amount FROM milestones WHERE milestone = 'dispatched' AND dt <= DATE '2025-07-01')
SELECT DATE '2025-07-01' AS dt, count(*) AS order_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS order_amount FROM d
