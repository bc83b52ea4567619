WITH
--@include facts
x AS (SELECT 1)
SELECT user_id, (isodow(date) - 1)::INT AS day_of_week, count(*)::BIGINT AS days_logged,
  avg(productivity_score) AS avg_score, avg(sleep_hours) AS avg_sleep,
  CASE WHEN coalesce(sum(planned_task_hours), 0) <> 0 THEN coalesce(sum(completed_task_hours), 0) / sum(planned_task_hours) END AS completion_ratio,
  CASE WHEN coalesce(sum(habits_planned), 0) <> 0 THEN coalesce(sum(habits_completed), 0) / sum(habits_planned) END AS habit_rate
FROM facts GROUP BY user_id, day_of_week
