WITH
--@include bounds
--@include scheduled
--@include habit_stats
x AS (SELECT 1)
SELECT user_id, habit_id, name, completion_rate,
       row_number() OVER (PARTITION BY user_id ORDER BY completion_rate, habit_id)::INT AS rank
FROM stats WHERE completion_rate IS NOT NULL
