WITH
--@include imports
--@include file_frame
--@include features
x AS (SELECT 1)
SELECT user_id, date, day_of_week, is_weekend, habit_completion_rate, task_completion_ratio FROM feat
