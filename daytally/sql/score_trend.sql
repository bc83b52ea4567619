SELECT a.user_id, a.date, a.productivity_score AS score, avg(b.productivity_score) AS mean_7d
FROM daily_records a JOIN daily_records b
  ON a.user_id = b.user_id AND b.date BETWEEN a.date - 6 AND a.date AND b.productivity_score IS NOT NULL
WHERE a.productivity_score IS NOT NULL
GROUP BY a.user_id, a.date, a.productivity_score
