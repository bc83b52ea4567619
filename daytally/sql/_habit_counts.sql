hk AS (
  SELECT d.user_id, d.date, h.habit_id, h.archived, coalesce(r.completed, false) AS done
  FROM days d JOIN habits h ON h.user_id = d.user_id
  LEFT JOIN habit_records r ON r.habit_id = h.habit_id AND r.date = d.date
  WHERE d.date >= h.start_date AND (h.schedule = 'daily' OR (h.schedule = 'weekdays' AND isodow(d.date) <= 5)
        OR (h.schedule = 'weekends' AND isodow(d.date) >= 6))
),
hagg AS (
  SELECT user_id, date, count(*) FILTER (WHERE NOT archived OR done) AS p,
         count(*) FILTER (WHERE done) AS c
  FROM hk GROUP BY user_id, date
),
anymark AS (
  SELECT DISTINCT h.user_id, r.date FROM habit_records r JOIN habits h USING (habit_id)
),
hc AS (
  SELECT d.user_id, d.date, coalesce(a.p, 0) AS habits_planned,
         CASE WHEN m.user_id IS NOT NULL THEN coalesce(a.c, 0) END AS habits_completed
  FROM days d LEFT JOIN hagg a USING (user_id, date) LEFT JOIN anymark m USING (user_id, date)
),
