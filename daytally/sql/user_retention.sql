WITH
--@include bounds
active AS (
  SELECT DISTINCT user_id, date_trunc('month', date)::DATE AS month
  FROM (SELECT user_id, date FROM habit_records UNION ALL SELECT user_id, date FROM time_blocks
        UNION ALL SELECT user_id, date FROM daily_records) t
  WHERE user_id IS NOT NULL AND date IS NOT NULL
),
joined AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM active), (SELECT hi FROM bounds), INTERVAL 1 MONTH))::DATE AS month)
SELECT j.cohort_month, date_diff('month', j.cohort_month, m.month)::INT AS month_number,
  count(*)::BIGINT AS cohort_users, count(a.user_id)::BIGINT AS active_users, count(a.user_id) / count(*) AS retention
FROM joined j JOIN months m ON m.month >= j.cohort_month
LEFT JOIN active a ON a.user_id = j.user_id AND a.month = m.month
GROUP BY j.cohort_month, m.month
