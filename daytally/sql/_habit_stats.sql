stats AS (
  SELECT h.habit_id, h.user_id, h.name,
         count(s.date)::INT AS scheduled_days,
         count(s.date) FILTER (WHERE s.done)::INT AS completed_days,
         CASE WHEN count(s.date) > 0 THEN count(s.date) FILTER (WHERE s.done) / count(s.date) END AS completion_rate,
         any_value(c.current) AS current_streak, any_value(l.longest) AS longest_streak
  FROM habits h LEFT JOIN scheduled s USING (habit_id)
       JOIN cur c USING (habit_id) JOIN lng l USING (habit_id)
  WHERE NOT h.archived
  GROUP BY h.habit_id, h.user_id, h.name
),
