WITH
--@include facts
x AS (SELECT 1)
SELECT * FROM facts
