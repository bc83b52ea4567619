WITH
--@include facts
x AS (SELECT 1)
SELECT user_id,
  count(*)::BIGINT AS days_logged,
  count(productivity_score)::BIGINT AS days_scored,
  avg(productivity_score) AS avg_productivity_score,
  arg_max(date, (productivity_score, -epoch(date))) FILTER (WHERE productivity_score IS NOT NULL) AS best_day,
  max(productivity_score) AS best_score,
  avg(sleep_hours) AS avg_sleep_hours, avg(energy_level) AS avg_energy_level, avg(mood_score) AS avg_mood_score,
  coalesce(sum(planned_task_hours), 0) AS planned_hours,
  coalesce(sum(completed_task_hours), 0) AS completed_hours,
  CASE WHEN coalesce(sum(planned_task_hours), 0) <> 0 THEN coalesce(sum(completed_task_hours), 0) / sum(planned_task_hours) END AS task_completion_ratio,
  coalesce(sum(study_hours), 0) AS study_hours,
  coalesce(sum(deep_work_hours), 0) AS deep_work_hours,
  avg(deep_work_hours) AS avg_daily_deep_work_hours,
  CASE WHEN coalesce(sum(habits_planned), 0) <> 0 THEN coalesce(sum(habits_completed), 0) / sum(habits_planned) END AS habit_completion_rate,
  sum(interruptions)::BIGINT AS total_interruptions
FROM facts GROUP BY user_id
