WITH
--@include bounds
days AS (
  SELECT u.user_id, CAST(unnest(generate_series(b.lo::TIMESTAMP, b.hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT user_id FROM habits) u, bounds b
),
--@include habit_counts
x AS (SELECT 1)
SELECT d.user_id, d.date, hc.habits_planned::INT AS habits_planned, hc.habits_completed::INT AS habits_completed
FROM days d JOIN hc USING (user_id, date)
