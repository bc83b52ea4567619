feat AS (
  SELECT f.*, (isodow(date) - 1)::INT AS day_of_week, (isodow(date) >= 6)::INT AS is_weekend,
    CASE WHEN habits_completed IS NOT NULL AND habits_planned > 0 THEN least(greatest(habits_completed / habits_planned, 0.0), 1.0) END AS habit_completion_rate,
    CASE WHEN completed_task_hours IS NOT NULL AND planned_task_hours > 0 THEN least(greatest(completed_task_hours / planned_task_hours, 0.0), 1.0) END AS task_completion_ratio
  FROM frame f
),
feat2 AS (
  SELECT a.*, y.productivity_score AS prev_productivity_score, y.habit_completion_rate AS prev_habit_completion_rate,
    (SELECT CASE WHEN count(b.productivity_score) >= 3 THEN avg(b.productivity_score) END FROM feat b
      WHERE b.user_id = a.user_id AND b.date BETWEEN a.date - 7 AND a.date - 1) AS rolling_7d_productivity
  FROM feat a LEFT JOIN feat y ON y.user_id = a.user_id AND y.date = a.date - 1
),
