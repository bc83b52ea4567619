WITH
--@include bounds
cal AS (
  SELECT h.habit_id, h.user_id, h.schedule, h.start_date,
         CAST(unnest(generate_series(greatest(b.lo, h.start_date)::TIMESTAMP, b.hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM habits h, bounds b
),
c2 AS (
  SELECT habit_id, user_id, date,
         (date >= start_date AND (schedule = 'daily' OR (schedule = 'weekdays' AND isodow(date) <= 5)
          OR (schedule = 'weekends' AND isodow(date) >= 6))) AS scheduled
  FROM cal
)
SELECT c.habit_id, c.user_id, c.date, c.scheduled, r.habit_id IS NOT NULL AS recorded,
       coalesce(r.completed, false) AS completed, r.note,
       CASE WHEN coalesce(r.completed, false) THEN 'done'
            WHEN c.scheduled AND r.habit_id IS NULL THEN 'missed (unrecorded)'
            WHEN c.scheduled THEN 'missed' ELSE '-' END AS status
FROM c2 c LEFT JOIN habit_records r ON r.habit_id = c.habit_id AND r.date = c.date
