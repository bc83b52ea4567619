WITH
--@include bounds
--@include scheduled
x AS (SELECT 1)
SELECT habit_id, current FROM cur
