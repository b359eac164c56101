WITH
-- include: waybills
done AS (SELECT 1)
SELECT DATE '2025-07-01' AS dt,
       count(*) FILTER (WHERE milestone = 'dispatched') - count(*) FILTER (WHERE milestone = 'transferred') AS bounding_order_count,
       CAST(coalesce(sum(amount) FILTER (WHERE milestone = 'dispatched'), 0)
            - coalesce(sum(amount) FILTER (WHERE milestone = 'transferred'), 0) AS DECIMAL(18,2)) AS bounding_order_amount
FROM firsts
