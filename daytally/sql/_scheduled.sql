sched_days AS (
  SELECT h.habit_id, h.user_id, h.schedule, h.start_date, h.archived,
         CAST(unnest(generate_series(h.start_date::TIMESTAMP, b.hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM habits h, bounds b
),
scheduled AS (
  SELECT s.habit_id, s.user_id, s.date, coalesce(r.completed, false) AS done
  FROM sched_days s LEFT JOIN habit_records r ON r.habit_id = s.habit_id AND r.date = s.date
  WHERE s.schedule = 'daily' OR (s.schedule = 'weekdays' AND isodow(s.date) <= 5)
     OR (s.schedule = 'weekends' AND isodow(s.date) >= 6)
),
runs AS (
  SELECT habit_id, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS length
  FROM (SELECT habit_id, date, done,
               row_number() OVER (PARTITION BY habit_id ORDER BY date)
               - row_number() OVER (PARTITION BY habit_id, done ORDER BY date) AS grp
        FROM scheduled) n
  WHERE done GROUP BY habit_id, grp
),
kept AS (
  SELECT s.* FROM scheduled s, bounds b WHERE NOT (s.date = b.hi AND NOT s.done)
),
last_miss AS (
  SELECT habit_id, max(date) FILTER (WHERE NOT done) AS lm FROM kept GROUP BY habit_id
),
cur AS (
  SELECT h.habit_id,
         coalesce(count(k.date) FILTER (WHERE lm.lm IS NULL OR k.date > lm.lm), 0)::INT AS current
  FROM habits h LEFT JOIN kept k USING (habit_id) LEFT JOIN last_miss lm USING (habit_id)
  GROUP BY h.habit_id
),
lng AS (
  SELECT h.habit_id, coalesce(max(r.length), 0)::INT AS longest
  FROM habits h LEFT JOIN runs r USING (habit_id) GROUP BY h.habit_id
),
