SELECT block_id, user_id, date,
  lpad(CAST(start_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(start_min % 60 AS VARCHAR), 2, '0') AS start_time,
  lpad(CAST(end_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(end_min % 60 AS VARCHAR), 2, '0') AS end_time,
  (end_min - start_min) / 60.0 AS hours,
  task_name, category,
  CASE priority WHEN 1 THEN 'high' WHEN 2 THEN 'medium' WHEN 3 THEN 'low' END AS priority_label,
  completed
FROM time_blocks
