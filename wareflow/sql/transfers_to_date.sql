WITH
-- include: milestones
t AS (SELECT DISTINCT waybill_id, amount FROM milestones WHERE milestone = 'transferred' AND dt <= DATE '2025-07-01')
SELECT DATE '2025-07-01' AS dt, count(*) AS order_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS order_amount FROM t
