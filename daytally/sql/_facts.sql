bs AS (
  SELECT user_id, date,
    round(sum(end_min - start_min) / 60.0, 4) AS planned_task_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE completed), 0) / 60.0, 4) AS completed_task_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study'), 0) / 60.0, 4) AS planned_study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study' AND completed), 0) / 60.0, 4) AS study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work'), 0) / 60.0, 4) AS planned_deep_work_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work' AND completed), 0) / 60.0, 4) AS deep_work_hours
  FROM time_blocks GROUP BY user_id, date
),
days AS (
  SELECT user_id, date FROM daily_records UNION SELECT user_id, date FROM bs
),
--@include habit_counts
facts AS (
  SELECT d.user_id, d.date,
    r.sleep_hours::DOUBLE AS sleep_hours, r.energy_level::DOUBLE AS energy_level,
    r.mood_score::DOUBLE AS mood_score, r.exercise_minutes::DOUBLE AS exercise_minutes,
    r.interruptions::DOUBLE AS interruptions,
    hc.habits_planned::DOUBLE AS habits_planned, hc.habits_completed::DOUBLE AS habits_completed,
    coalesce(b.planned_task_hours, 0)::DOUBLE AS planned_task_hours,
    coalesce(b.completed_task_hours, 0)::DOUBLE AS completed_task_hours,
    coalesce(b.planned_study_hours, 0)::DOUBLE AS planned_study_hours,
    coalesce(b.study_hours, 0)::DOUBLE AS study_hours,
    coalesce(b.planned_deep_work_hours, 0)::DOUBLE AS planned_deep_work_hours,
    coalesce(b.deep_work_hours, 0)::DOUBLE AS deep_work_hours,
    r.productivity_score::DOUBLE AS productivity_score
  FROM days d JOIN hc USING (user_id, date)
  LEFT JOIN daily_records r USING (user_id, date) LEFT JOIN bs b USING (user_id, date)
),
