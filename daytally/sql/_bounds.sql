bounds AS (
  SELECT min(date) AS lo, max(date) AS hi
  FROM (SELECT date FROM daily_records UNION ALL SELECT date FROM time_blocks
        UNION ALL SELECT date FROM habit_records) t
),
