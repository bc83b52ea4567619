WITH
--@include imports
--@include file_frame
--@include features
x AS (SELECT 1)
SELECT user_id, date, sleep_hours::DOUBLE AS sleep_hours, energy_level::DOUBLE AS energy_level, habits_planned::DOUBLE AS habits_planned, planned_task_hours::DOUBLE AS planned_task_hours, planned_study_hours::DOUBLE AS planned_study_hours, planned_deep_work_hours::DOUBLE AS planned_deep_work_hours, day_of_week::INT AS day_of_week, is_weekend::DOUBLE AS is_weekend, prev_productivity_score::DOUBLE AS prev_productivity_score, prev_habit_completion_rate::DOUBLE AS prev_habit_completion_rate, rolling_7d_productivity::DOUBLE AS rolling_7d_productivity FROM feat2 WHERE productivity_score IS NOT NULL
