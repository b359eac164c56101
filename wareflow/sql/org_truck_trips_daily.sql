WITH
-- include: geo
done AS (SELECT 1)
SELECT t.dt, t.start_org_id, g.org_name, t.truck_type, count(*) AS trans_finish_count,
       CAST(sum(t.actual_distance) AS DECIMAL(18,2)) AS trans_finish_distance, CAST(sum(t.secs) AS BIGINT) AS trans_finish_dur_sec
FROM trips t LEFT JOIN orgs g ON g.org_id = t.start_org_id
GROUP BY t.dt, t.start_org_id, g.org_name, t.truck_type
