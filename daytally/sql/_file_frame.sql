frame AS (SELECT user_id, date, sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, habits_planned, habits_completed, planned_task_hours, completed_task_hours, planned_study_hours, study_hours, planned_deep_work_hours, deep_work_hours, productivity_score FROM cleaned),
