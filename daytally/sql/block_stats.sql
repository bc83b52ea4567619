SELECT user_id, date,
  count(*)::BIGINT AS block_count,
  count(*) FILTER (WHERE completed)::BIGINT AS completed_count,
  round(sum(end_min - start_min) / 60.0, 4) AS planned_hours,
  round(coalesce(sum(end_min - start_min) FILTER (WHERE completed), 0) / 60.0, 4) AS completed_hours,
  CASE WHEN sum(end_min - start_min) <> 0
       THEN coalesce(sum(end_min - start_min) FILTER (WHERE completed), 0) / sum(end_min - start_min) END AS completion_ratio,
  round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study'), 0) / 60.0, 4) AS planned_study_hours,
  round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study' AND completed), 0) / 60.0, 4) AS study_hours,
  round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work'), 0) / 60.0, 4) AS planned_deep_work_hours,
  round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work' AND completed), 0) / 60.0, 4) AS deep_work_hours
FROM time_blocks
GROUP BY user_id, date
