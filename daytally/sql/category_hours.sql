WITH used AS (
  SELECT user_id, category, sum(end_min - start_min) AS p,
         coalesce(sum(end_min - start_min) FILTER (WHERE completed), 0) AS c
  FROM time_blocks GROUP BY user_id, category
), keys AS (
  SELECT user_id, category FROM used
  UNION SELECT DISTINCT user_id, 'study' FROM used
  UNION SELECT DISTINCT user_id, 'deep_work' FROM used
)
SELECT k.user_id, k.category,
  round(coalesce(u.p, 0) / 60.0, 4) AS planned_hours,
  round(coalesce(u.c, 0) / 60.0, 4) AS completed_hours,
  CASE WHEN u.p <> 0 THEN u.c / u.p END AS done_share
FROM keys k LEFT JOIN used u USING (user_id, category)
