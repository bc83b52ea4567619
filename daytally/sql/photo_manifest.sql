WITH RECURSIVE
--@include manifest
x AS (SELECT 1)
SELECT * FROM manifest
