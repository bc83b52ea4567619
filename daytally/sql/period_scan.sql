SELECT user_id, date, sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, journal, productivity_score
FROM daily_records
