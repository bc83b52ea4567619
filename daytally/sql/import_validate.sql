WITH
--@include imports
--@include quality
tot AS (SELECT user_id, sum(missing)::BIGINT AS missing_values, sum(out_of_range)::BIGINT AS out_of_range,
  coalesce(sum(above_planned), 0)::BIGINT AS above_planned FROM qr GROUP BY user_id)
SELECT c.user_id, c.rows, c.fatal, t.missing_values, t.out_of_range, t.above_planned,
  coalesce(c.fatal IS NULL AND t.missing_values = 0 AND t.out_of_range = 0 AND t.above_planned = 0, false) AS ok
FROM checks c LEFT JOIN tot t USING (user_id)
