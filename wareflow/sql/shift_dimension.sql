SELECT shift_id, line_id, line_name, start_org_id, start_org_name, end_org_id, end_org_name, estimated_minutes,
       driver1_emp_id, driver2_emp_id, truck_id
FROM (SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY actual_start_time DESC, task_id DESC) AS rn
      FROM transport_task WHERE is_deleted = '0')
WHERE rn = 1
