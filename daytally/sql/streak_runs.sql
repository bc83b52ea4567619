WITH
--@include bounds
--@include scheduled
x AS (SELECT 1)
SELECT habit_id, run_start, run_end, length FROM runs
