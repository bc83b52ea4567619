WITH
--@include facts
wk AS (
  SELECT user_id, date_trunc('week', date)::DATE AS week_start,
    count(*)::BIGINT AS days_logged,
    avg(productivity_score) AS avg_score, avg(sleep_hours) AS avg_sleep,
    coalesce(sum(planned_task_hours), 0) AS planned_hours,
    coalesce(sum(completed_task_hours), 0) AS completed_hours,
    coalesce(sum(study_hours), 0) AS study_hours,
    coalesce(sum(deep_work_hours), 0) AS deep_work_hours,
    coalesce(sum(habits_completed), 0) AS habits_completed,
    coalesce(sum(habits_planned), 0) AS habits_planned
  FROM facts GROUP BY user_id, week_start
)
SELECT *,
  CASE WHEN planned_hours <> 0 THEN completed_hours / planned_hours END AS completion_ratio,
  CASE WHEN habits_planned <> 0 THEN habits_completed / habits_planned END AS habit_rate
FROM wk
