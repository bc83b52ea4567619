WITH
--@include bounds
--@include scheduled
x AS (SELECT 1)
SELECT c.habit_id, c.current, l.longest FROM cur c JOIN lng l USING (habit_id)
