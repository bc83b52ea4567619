WITH
--@include imports
--@include bounds
taken AS (
  SELECT p.user_id, d AS date,
    CASE WHEN sleep_hours__num BETWEEN 0 AND 24 THEN sleep_hours__num END AS sleep_hours,
    CASE WHEN energy_level__num BETWEEN 1 AND 10 AND energy_level__num % 1 = 0 THEN energy_level__num::INT END AS energy_level,
    CASE WHEN mood_score__num BETWEEN 1 AND 10 AND mood_score__num % 1 = 0 THEN mood_score__num::INT END AS mood_score,
    CASE WHEN exercise_minutes__num BETWEEN 0 AND 1440 THEN exercise_minutes__num END AS exercise_minutes,
    CASE WHEN interruptions__num BETWEEN 0 AND 500 AND interruptions__num % 1 = 0 THEN interruptions__num::INT END AS interruptions,
    CASE WHEN productivity_score__num BETWEEN 0 AND 100 THEN productivity_score__num END AS productivity_score
  FROM parsed p JOIN checks c ON c.user_id = p.user_id
  WHERE c.fatal IS NULL OR c.fatal = 'too_few_targets'
)
SELECT t.* FROM taken t
WHERE date <= (SELECT hi FROM bounds)
  AND coalesce(sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, productivity_score) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily_records r WHERE r.user_id = t.user_id AND r.date = t.date)
