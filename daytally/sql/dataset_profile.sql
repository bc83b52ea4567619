WITH
--@include imports
pc AS (
  SELECT user_id, 'sleep_hours' AS column_name, count(sleep_hours)::BIGINT AS non_null, avg(sleep_hours) AS mean, stddev_samp(sleep_hours) AS stddev, min(sleep_hours) AS min, max(sleep_hours) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'energy_level' AS column_name, count(energy_level)::BIGINT AS non_null, avg(energy_level) AS mean, stddev_samp(energy_level) AS stddev, min(energy_level) AS min, max(energy_level) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'mood_score' AS column_name, count(mood_score)::BIGINT AS non_null, avg(mood_score) AS mean, stddev_samp(mood_score) AS stddev, min(mood_score) AS min, max(mood_score) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'exercise_minutes' AS column_name, count(exercise_minutes)::BIGINT AS non_null, avg(exercise_minutes) AS mean, stddev_samp(exercise_minutes) AS stddev, min(exercise_minutes) AS min, max(exercise_minutes) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'interruptions' AS column_name, count(interruptions)::BIGINT AS non_null, avg(interruptions) AS mean, stddev_samp(interruptions) AS stddev, min(interruptions) AS min, max(interruptions) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'habits_planned' AS column_name, count(habits_planned)::BIGINT AS non_null, avg(habits_planned) AS mean, stddev_samp(habits_planned) AS stddev, min(habits_planned) AS min, max(habits_planned) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'habits_completed' AS column_name, count(habits_completed)::BIGINT AS non_null, avg(habits_completed) AS mean, stddev_samp(habits_completed) AS stddev, min(habits_completed) AS min, max(habits_completed) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'planned_task_hours' AS column_name, count(planned_task_hours)::BIGINT AS non_null, avg(planned_task_hours) AS mean, stddev_samp(planned_task_hours) AS stddev, min(planned_task_hours) AS min, max(planned_task_hours) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'completed_task_hours' AS column_name, count(completed_task_hours)::BIGINT AS non_null, avg(completed_task_hours) AS mean, stddev_samp(completed_task_hours) AS stddev, min(completed_task_hours) AS min, max(completed_task_hours) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'planned_study_hours' AS column_name, count(planned_study_hours)::BIGINT AS non_null, avg(planned_study_hours) AS mean, stddev_samp(planned_study_hours) AS stddev, min(planned_study_hours) AS min, max(planned_study_hours) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'study_hours' AS column_name, count(study_hours)::BIGINT AS non_null, avg(study_hours) AS mean, stddev_samp(study_hours) AS stddev, min(study_hours) AS min, max(study_hours) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'planned_deep_work_hours' AS column_name, count(planned_deep_work_hours)::BIGINT AS non_null, avg(planned_deep_work_hours) AS mean, stddev_samp(planned_deep_work_hours) AS stddev, min(planned_deep_work_hours) AS min, max(planned_deep_work_hours) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'deep_work_hours' AS column_name, count(deep_work_hours)::BIGINT AS non_null, avg(deep_work_hours) AS mean, stddev_samp(deep_work_hours) AS stddev, min(deep_work_hours) AS min, max(deep_work_hours) AS max FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT user_id, 'productivity_score' AS column_name, count(productivity_score)::BIGINT AS non_null, avg(productivity_score) AS mean, stddev_samp(productivity_score) AS stddev, min(productivity_score) AS min, max(productivity_score) AS max FROM cleaned GROUP BY user_id
),
ps AS (SELECT user_id, min(date) AS first_date, max(date) AS last_date, sum((sleep_hours IS NULL)::BIGINT + (energy_level IS NULL)::BIGINT + (mood_score IS NULL)::BIGINT + (exercise_minutes IS NULL)::BIGINT + (interruptions IS NULL)::BIGINT + (habits_planned IS NULL)::BIGINT + (habits_completed IS NULL)::BIGINT + (planned_task_hours IS NULL)::BIGINT + (completed_task_hours IS NULL)::BIGINT + (planned_study_hours IS NULL)::BIGINT + (study_hours IS NULL)::BIGINT + (planned_deep_work_hours IS NULL)::BIGINT + (deep_work_hours IS NULL)::BIGINT + (productivity_score IS NULL)::BIGINT)::BIGINT AS missing_total FROM cleaned GROUP BY user_id)
SELECT pc.user_id, pc.column_name, ps.first_date, ps.last_date, ps.missing_total, pc.non_null, pc.mean, pc.stddev, pc.min, pc.max
FROM pc JOIN ps USING (user_id)
