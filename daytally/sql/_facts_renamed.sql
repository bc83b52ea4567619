f_bs AS (
  SELECT user_id, date,
    round(sum(end_min - start_min) / 60.0, 4) AS planned_task_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE completed), 0) / 60.0, 4) AS completed_task_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study'), 0) / 60.0, 4) AS planned_study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study' AND completed), 0) / 60.0, 4) AS study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work'), 0) / 60.0, 4) AS planned_deep_work_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work' AND completed), 0) / 60.0, 4) AS deep_work_hours
  FROM time_blocks GROUP BY user_id, date
),
f_days AS (
  SELECT user_id, date FROM daily_records UNION SELECT user_id, date FROM f_bs
),
f_hk AS (
  SELECT d.user_id, d.date, h.habit_id, h.archived, coalesce(r.completed, false) AS done
  FROM f_days d JOIN habits h ON h.user_id = d.user_id
  LEFT JOIN habit_records r ON r.habit_id = h.habit_id AND r.date = d.date
  WHERE d.date >= h.start_date AND (h.schedule = 'daily' OR (h.schedule = 'weekdays' AND isodow(d.date) <= 5)
        OR (h.schedule = 'weekends' AND isodow(d.date) >= 6))
),
f_hagg AS (
  SELECT user_id, date, count(*) FILTER (WHERE NOT archived OR done) AS p,
         count(*) FILTER (WHERE done) AS c
  FROM f_hk GROUP BY user_id, date
),
f_anymark AS (
  SELECT DISTINCT h.user_id, r.date FROM habit_records r JOIN habits h USING (habit_id)
),
f_hc AS (
  SELECT d.user_id, d.date, coalesce(a.p, 0) AS habits_planned,
         CASE WHEN m.user_id IS NOT NULL THEN coalesce(a.c, 0) END AS habits_completed
  FROM f_days d LEFT JOIN f_hagg a USING (user_id, date) LEFT JOIN f_anymark m USING (user_id, date)
),
f_facts AS (
  SELECT d.user_id, d.date,
    r.sleep_hours::DOUBLE AS sleep_hours, r.energy_level::DOUBLE AS energy_level,
    r.mood_score::DOUBLE AS mood_score, r.exercise_minutes::DOUBLE AS exercise_minutes,
    r.interruptions::DOUBLE AS interruptions,
    f_hc.habits_planned::DOUBLE AS habits_planned, f_hc.habits_completed::DOUBLE AS habits_completed,
    coalesce(b.planned_task_hours, 0)::DOUBLE AS planned_task_hours,
    coalesce(b.completed_task_hours, 0)::DOUBLE AS completed_task_hours,
    coalesce(b.planned_study_hours, 0)::DOUBLE AS planned_study_hours,
    coalesce(b.study_hours, 0)::DOUBLE AS study_hours,
    coalesce(b.planned_deep_work_hours, 0)::DOUBLE AS planned_deep_work_hours,
    coalesce(b.deep_work_hours, 0)::DOUBLE AS deep_work_hours,
    r.productivity_score::DOUBLE AS productivity_score
  FROM f_days d JOIN f_hc USING (user_id, date)
  LEFT JOIN daily_records r USING (user_id, date) LEFT JOIN f_bs b USING (user_id, date)
),
