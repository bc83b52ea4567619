WITH
--@include imports
--@include file_frame
--@include features
x AS (SELECT 1)
SELECT user_id, date, sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, habits_planned, habits_completed, planned_task_hours, completed_task_hours, planned_study_hours, study_hours, planned_deep_work_hours, deep_work_hours, productivity_score, day_of_week, is_weekend, habit_completion_rate, task_completion_ratio, prev_productivity_score, prev_habit_completion_rate, rolling_7d_productivity FROM feat2 WHERE productivity_score IS NOT NULL
