WITH
--@include imports
x AS (SELECT 1)
SELECT user_id, count(*)::BIGINT AS rows_in, count(productivity_score)::BIGINT AS rows_out,
  (count(*) - count(productivity_score))::BIGINT AS dropped_missing_target,
  sum(n_nulled)::BIGINT AS values_nulled, sum(n_capped)::BIGINT AS values_capped
FROM cleaned GROUP BY user_id
