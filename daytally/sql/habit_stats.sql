WITH
--@include bounds
--@include scheduled
--@include habit_stats
x AS (SELECT 1)
SELECT * FROM stats
