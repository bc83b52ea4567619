WITH
--@include imports
--@include quality
x AS (SELECT 1)
SELECT user_id, column_name, missing, out_of_range, above_planned,
  max(missing + out_of_range + coalesce(above_planned, 0)) OVER (PARTITION BY user_id) = 0 AS ok
FROM qr
