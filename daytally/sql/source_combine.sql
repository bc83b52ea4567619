WITH
--@include imports
--@include facts
x AS (SELECT 1)
SELECT user_id, date, 'log' AS origin, sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, habits_planned, habits_completed, planned_task_hours, completed_task_hours, planned_study_hours, study_hours, planned_deep_work_hours, deep_work_hours, productivity_score FROM facts
UNION ALL
SELECT c.user_id, c.date, 'file' AS origin, c.sleep_hours, c.energy_level, c.mood_score, c.exercise_minutes, c.interruptions, c.habits_planned, c.habits_completed, c.planned_task_hours, c.completed_task_hours, c.planned_study_hours, c.study_hours, c.planned_deep_work_hours, c.deep_work_hours, c.productivity_score
FROM cleaned c ANTI JOIN facts f USING (user_id, date)
