WITH
--@include bounds
cal AS (
  SELECT h.habit_id, h.user_id, h.schedule, h.start_date,
         CAST(unnest(generate_series(greatest(b.lo, h.start_date)::TIMESTAMP, b.hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM habits h, bounds b
)
SELECT habit_id, user_id, date,
       (date >= start_date AND (schedule = 'daily' OR (schedule = 'weekdays' AND isodow(date) <= 5)
        OR (schedule = 'weekends' AND isodow(date) >= 6))) AS scheduled
FROM cal
