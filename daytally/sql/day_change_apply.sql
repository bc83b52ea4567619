--@include day_replay
zz AS (SELECT 1)
SELECT user_id, date, sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, journal, productivity_score FROM daily_records ANTI JOIN final USING (user_id, date)
UNION ALL
SELECT user_id, date, s_sleep_hours AS sleep_hours, s_energy_level AS energy_level, s_mood_score AS mood_score, s_exercise_minutes AS exercise_minutes, s_interruptions AS interruptions, s_journal AS journal, s_productivity_score AS productivity_score FROM final WHERE ex
