SELECT truck_id, truck_type, md5(truck_no) AS truck_no_md5, substring(truck_no, 1, 1) || '*' AS truck_no_masked
FROM (SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY actual_start_time DESC, task_id DESC) AS rn
      FROM transport_task WHERE is_deleted = '0')
WHERE rn = 1
