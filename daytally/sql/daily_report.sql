WITH
--@include facts
x AS (SELECT 1)
SELECT *,
  CASE WHEN habits_planned <> 0 THEN habits_completed / habits_planned END AS habit_rate,
  CASE WHEN planned_task_hours <> 0 THEN completed_task_hours / planned_task_hours END AS task_completion
FROM facts
