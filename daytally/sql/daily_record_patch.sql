--@include day_replay
zz AS (SELECT 1)
SELECT f.user_id, f.date, f.ex AS present, CASE WHEN f.ex THEN f.s_sleep_hours END AS sleep_hours, CASE WHEN f.ex THEN f.s_energy_level END AS energy_level, CASE WHEN f.ex THEN f.s_mood_score END AS mood_score, CASE WHEN f.ex THEN f.s_exercise_minutes END AS exercise_minutes, CASE WHEN f.ex THEN f.s_interruptions END AS interruptions, CASE WHEN f.ex THEN f.s_journal END AS journal, CASE WHEN f.ex THEN f.s_productivity_score END AS productivity_score
FROM final f WHERE EXISTS (SELECT 1 FROM walk w WHERE w.user_id = f.user_id AND w.date = f.date AND w.accepted)
