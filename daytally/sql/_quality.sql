qr AS (
  SELECT user_id, 'sleep_hours' AS column_name, count(*) FILTER (WHERE sleep_hours__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE sleep_hours__num IS NOT NULL AND NOT sleep_hours__num BETWEEN 0 AND 24)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'energy_level' AS column_name, count(*) FILTER (WHERE energy_level__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE energy_level__num IS NOT NULL AND NOT energy_level__num BETWEEN 1 AND 10)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'mood_score' AS column_name, count(*) FILTER (WHERE mood_score__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE mood_score__num IS NOT NULL AND NOT mood_score__num BETWEEN 1 AND 10)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'exercise_minutes' AS column_name, count(*) FILTER (WHERE exercise_minutes__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE exercise_minutes__num IS NOT NULL AND NOT exercise_minutes__num BETWEEN 0 AND 1440)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'interruptions' AS column_name, count(*) FILTER (WHERE interruptions__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE interruptions__num IS NOT NULL AND NOT interruptions__num BETWEEN 0 AND 500)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'habits_planned' AS column_name, count(*) FILTER (WHERE habits_planned__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE habits_planned__num IS NOT NULL AND NOT habits_planned__num BETWEEN 0 AND 100)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'habits_completed' AS column_name, count(*) FILTER (WHERE habits_completed__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE habits_completed__num IS NOT NULL AND NOT habits_completed__num BETWEEN 0 AND 100)::BIGINT AS out_of_range,
    (count(*) FILTER (WHERE habits_completed__num IS NOT NULL AND habits_planned__num IS NOT NULL AND habits_completed__num > habits_planned__num))::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'planned_task_hours' AS column_name, count(*) FILTER (WHERE planned_task_hours__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE planned_task_hours__num IS NOT NULL AND NOT planned_task_hours__num BETWEEN 0 AND 24)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'completed_task_hours' AS column_name, count(*) FILTER (WHERE completed_task_hours__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE completed_task_hours__num IS NOT NULL AND NOT completed_task_hours__num BETWEEN 0 AND 24)::BIGINT AS out_of_range,
    (count(*) FILTER (WHERE completed_task_hours__num IS NOT NULL AND planned_task_hours__num IS NOT NULL AND completed_task_hours__num > planned_task_hours__num))::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'planned_study_hours' AS column_name, count(*) FILTER (WHERE planned_study_hours__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE planned_study_hours__num IS NOT NULL AND NOT planned_study_hours__num BETWEEN 0 AND 24)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'study_hours' AS column_name, count(*) FILTER (WHERE study_hours__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE study_hours__num IS NOT NULL AND NOT study_hours__num BETWEEN 0 AND 24)::BIGINT AS out_of_range,
    (count(*) FILTER (WHERE study_hours__num IS NOT NULL AND planned_study_hours__num IS NOT NULL AND study_hours__num > planned_study_hours__num))::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'planned_deep_work_hours' AS column_name, count(*) FILTER (WHERE planned_deep_work_hours__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE planned_deep_work_hours__num IS NOT NULL AND NOT planned_deep_work_hours__num BETWEEN 0 AND 24)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'deep_work_hours' AS column_name, count(*) FILTER (WHERE deep_work_hours__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE deep_work_hours__num IS NOT NULL AND NOT deep_work_hours__num BETWEEN 0 AND 24)::BIGINT AS out_of_range,
    (count(*) FILTER (WHERE deep_work_hours__num IS NOT NULL AND planned_deep_work_hours__num IS NOT NULL AND deep_work_hours__num > planned_deep_work_hours__num))::BIGINT AS above_planned
  FROM good GROUP BY user_id
  UNION ALL
  SELECT user_id, 'productivity_score' AS column_name, count(*) FILTER (WHERE productivity_score__miss)::BIGINT AS missing,
    count(*) FILTER (WHERE productivity_score__num IS NOT NULL AND NOT productivity_score__num BETWEEN 0 AND 100)::BIGINT AS out_of_range,
    (NULL)::BIGINT AS above_planned
  FROM good GROUP BY user_id
),
