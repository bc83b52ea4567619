WITH

days AS (SELECT DISTINCT user_id, date FROM score_requests),
hk AS (
  SELECT d.user_id, d.date, h.habit_id, h.archived, coalesce(r.completed, false) AS done
  FROM days d JOIN habits h ON h.user_id = d.user_id
  LEFT JOIN habit_records r ON r.habit_id = h.habit_id AND r.date = d.date
  WHERE d.date >= h.start_date AND (h.schedule = 'daily' OR (h.schedule = 'weekdays' AND isodow(d.date) <= 5)
        OR (h.schedule = 'weekends' AND isodow(d.date) >= 6))
),
hagg AS (
  SELECT user_id, date, count(*) FILTER (WHERE NOT archived OR done) AS p,
         count(*) FILTER (WHERE done) AS c
  FROM hk GROUP BY user_id, date
),
anymark AS (
  SELECT DISTINCT h.user_id, r.date FROM habit_records r JOIN habits h USING (habit_id)
),
hc AS (
  SELECT d.user_id, d.date, coalesce(a.p, 0) AS habits_planned,
         CASE WHEN m.user_id IS NOT NULL THEN coalesce(a.c, 0) END AS habits_completed
  FROM days d LEFT JOIN hagg a USING (user_id, date) LEFT JOIN anymark m USING (user_id, date)
),
bs AS (
  SELECT b.user_id, b.date,
    round(sum(end_min - start_min) / 60.0, 4) AS planned_task_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE completed), 0) / 60.0, 4) AS completed_task_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study'), 0) / 60.0, 4) AS planned_study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study' AND completed), 0) / 60.0, 4) AS study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work'), 0) / 60.0, 4) AS planned_deep_work_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work' AND completed), 0) / 60.0, 4) AS deep_work_hours
  FROM time_blocks b JOIN days d ON d.user_id = b.user_id AND d.date = b.date GROUP BY b.user_id, b.date
),
owners AS (SELECT DISTINCT user_id FROM habits),
logged AS (
  SELECT d.user_id, d.date,
    r.sleep_hours::DOUBLE AS sleep_hours, r.energy_level::DOUBLE AS energy_level, r.mood_score::DOUBLE AS mood_score,
    r.exercise_minutes::DOUBLE AS exercise_minutes, r.interruptions::DOUBLE AS interruptions,
    CASE WHEN o.user_id IS NOT NULL THEN hc.habits_planned END::DOUBLE AS habits_planned,
    CASE WHEN o.user_id IS NOT NULL THEN hc.habits_completed END::DOUBLE AS habits_completed,
    b.planned_task_hours, b.completed_task_hours, b.planned_study_hours, b.study_hours,
    b.planned_deep_work_hours, b.deep_work_hours
  FROM days d LEFT JOIN daily_records r USING (user_id, date) LEFT JOIN hc USING (user_id, date)
    LEFT JOIN owners o USING (user_id) LEFT JOIN bs b USING (user_id, date)
),
q2 AS (SELECT q.*, list_filter([CASE WHEN q.sleep_hours IS NOT NULL AND NOT q.sleep_hours BETWEEN 0 AND 24 THEN 'sleep_hours' END, CASE WHEN q.energy_level IS NOT NULL AND NOT q.energy_level BETWEEN 1 AND 10 THEN 'energy_level' END, CASE WHEN q.mood_score IS NOT NULL AND NOT q.mood_score BETWEEN 1 AND 10 THEN 'mood_score' END, CASE WHEN q.exercise_minutes IS NOT NULL AND NOT q.exercise_minutes BETWEEN 0 AND 1440 THEN 'exercise_minutes' END, CASE WHEN q.interruptions IS NOT NULL AND NOT q.interruptions BETWEEN 0 AND 500 THEN 'interruptions' END, CASE WHEN q.habits_planned IS NOT NULL AND NOT q.habits_planned BETWEEN 0 AND 100 THEN 'habits_planned' END, CASE WHEN q.habits_completed IS NOT NULL AND NOT q.habits_completed BETWEEN 0 AND 100 THEN 'habits_completed' END, CASE WHEN q.planned_task_hours IS NOT NULL AND NOT q.planned_task_hours BETWEEN 0 AND 24 THEN 'planned_task_hours' END, CASE WHEN q.completed_task_hours IS NOT NULL AND NOT q.completed_task_hours BETWEEN 0 AND 24 THEN 'completed_task_hours' END, CASE WHEN q.planned_study_hours IS NOT NULL AND NOT q.planned_study_hours BETWEEN 0 AND 24 THEN 'planned_study_hours' END, CASE WHEN q.study_hours IS NOT NULL AND NOT q.study_hours BETWEEN 0 AND 24 THEN 'study_hours' END, CASE WHEN q.planned_deep_work_hours IS NOT NULL AND NOT q.planned_deep_work_hours BETWEEN 0 AND 24 THEN 'planned_deep_work_hours' END, CASE WHEN q.deep_work_hours IS NOT NULL AND NOT q.deep_work_hours BETWEEN 0 AND 24 THEN 'deep_work_hours' END, CASE WHEN q.prev_productivity_score IS NOT NULL AND NOT q.prev_productivity_score BETWEEN 0 AND 100 THEN 'prev_productivity_score' END], lambda x: x IS NOT NULL) AS bad FROM score_requests q),
si AS (SELECT q.request_id, q.user_id, q.date,
  CASE WHEN len(bad) = 0 THEN coalesce(q.sleep_hours, l.sleep_hours) END AS sleep_hours,
  CASE WHEN len(bad) = 0 THEN coalesce(q.energy_level, l.energy_level) END AS energy_level,
  CASE WHEN len(bad) = 0 THEN coalesce(q.mood_score, l.mood_score) END AS mood_score,
  CASE WHEN len(bad) = 0 THEN coalesce(q.exercise_minutes, l.exercise_minutes) END AS exercise_minutes,
  CASE WHEN len(bad) = 0 THEN coalesce(q.interruptions, l.interruptions) END AS interruptions,
  CASE WHEN len(bad) = 0 THEN coalesce(q.habits_planned, l.habits_planned) END AS habits_planned,
  CASE WHEN len(bad) = 0 THEN coalesce(q.habits_completed, l.habits_completed) END AS habits_completed,
  CASE WHEN len(bad) = 0 THEN coalesce(q.planned_task_hours, l.planned_task_hours) END AS planned_task_hours,
  CASE WHEN len(bad) = 0 THEN coalesce(q.completed_task_hours, l.completed_task_hours) END AS completed_task_hours,
  CASE WHEN len(bad) = 0 THEN coalesce(q.planned_study_hours, l.planned_study_hours) END AS planned_study_hours,
  CASE WHEN len(bad) = 0 THEN coalesce(q.study_hours, l.study_hours) END AS study_hours,
  CASE WHEN len(bad) = 0 THEN coalesce(q.planned_deep_work_hours, l.planned_deep_work_hours) END AS planned_deep_work_hours,
  CASE WHEN len(bad) = 0 THEN coalesce(q.deep_work_hours, l.deep_work_hours) END AS deep_work_hours,
  CASE WHEN len(bad) = 0 THEN q.prev_productivity_score END AS prev_override,
  len(bad) = 0 AS valid,
  CASE WHEN len(bad) > 0 THEN 'override out of range: ' || array_to_string(bad, ', ') END AS reason
FROM q2 q LEFT JOIN logged l USING (user_id, date)),
--@include facts_renamed
v AS (
  SELECT request_id, user_id, date, sleep_hours, energy_level, habits_planned, planned_task_hours,
    coalesce(planned_study_hours, 0.0) AS planned_study_hours, coalesce(planned_deep_work_hours, 0.0) AS planned_deep_work_hours,
    prev_override,
    sleep_hours IS NOT NULL AND energy_level IS NOT NULL AND habits_planned IS NOT NULL AND planned_task_hours IS NOT NULL AS ok
  FROM si WHERE valid
),
lag AS (
  SELECT v.request_id,
    max(f.productivity_score) FILTER (WHERE f.date = v.date - 1) AS prev_s,
    max(CASE WHEN f.habits_completed IS NOT NULL AND f.habits_planned > 0 THEN least(greatest(f.habits_completed / f.habits_planned, 0.0), 1.0) END)
      FILTER (WHERE f.date = v.date - 1) AS prev_hr,
    count(f.productivity_score) AS n, avg(f.productivity_score) AS a
  FROM v LEFT JOIN f_facts f ON f.user_id = v.user_id AND f.date BETWEEN v.date - 7 AND v.date - 1
  GROUP BY v.request_id
),
z AS (
  SELECT v.*, coalesce(v.prev_override, l.prev_s) AS prev_productivity_score, l.prev_hr AS prev_habit_completion_rate,
    CASE WHEN l.n >= 3 THEN l.a END AS rolling_7d_productivity
  FROM v JOIN lag l USING (request_id)
)
SELECT request_id, ok, sleep_hours, energy_level, habits_planned, planned_task_hours, planned_study_hours,
  planned_deep_work_hours, (isodow(date) - 1)::INT AS day_of_week, (isodow(date) >= 6)::INT AS is_weekend,
  prev_productivity_score, prev_habit_completion_rate, rolling_7d_productivity,
  list_filter(['prev_productivity_score', 'prev_habit_completion_rate', 'rolling_7d_productivity'],
    lambda x: (x = 'prev_productivity_score' AND prev_productivity_score IS NULL)
           OR (x = 'prev_habit_completion_rate' AND prev_habit_completion_rate IS NULL)
           OR (x = 'rolling_7d_productivity' AND rolling_7d_productivity IS NULL)) AS imputed
FROM z
