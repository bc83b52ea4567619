WITH RECURSIVE
--@include manifest
days AS (
  SELECT user_id, date FROM daily_records UNION SELECT user_id, date FROM time_blocks UNION SELECT user_id, date FROM habit_records
),
--@include habit_counts
bs AS (
  SELECT user_id, date, count(*)::BIGINT AS block_count, round(sum(end_min - start_min) / 60.0, 4) AS planned_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE completed), 0) / 60.0, 4) AS completed_hours
  FROM time_blocks GROUP BY user_id, date
),
ph AS (
  SELECT user_id, date, list(stored_path ORDER BY upload_id) AS photos FROM manifest WHERE stored_path IS NOT NULL GROUP BY user_id, date
)
SELECT d.user_id, d.date, r.user_id IS NOT NULL AS has_record, r.sleep_hours, r.energy_level, r.mood_score,
  r.exercise_minutes, r.interruptions, r.productivity_score, r.journal[:30] AS journal_preview,
  coalesce(ph.photos, []::VARCHAR[]) AS photos, coalesce(bs.block_count, 0)::BIGINT AS block_count,
  coalesce(bs.planned_hours, 0.0) AS planned_hours, coalesce(bs.completed_hours, 0.0) AS completed_hours,
  hc.habits_planned::INT AS habits_planned, hc.habits_completed::INT AS habits_completed
FROM days d JOIN hc USING (user_id, date) LEFT JOIN daily_records r USING (user_id, date)
  LEFT JOIN bs USING (user_id, date) LEFT JOIN ph USING (user_id, date)
