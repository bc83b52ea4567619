WITH names AS (SELECT user_name, min(login_id) AS user_id FROM user_logins GROUP BY user_name),
owned AS (
  SELECT n.user_id, 'user_logins' AS table_name FROM user_logins l JOIN names n ON l.user_name = n.user_name
  UNION ALL SELECT user_id, 'habit_records' FROM habit_records
  UNION ALL SELECT h.user_id, 'habit_records' FROM habit_records r
    JOIN (SELECT DISTINCT habit_id, user_id FROM habits) h ON h.habit_id = r.habit_id AND h.user_id IS DISTINCT FROM r.user_id
  UNION ALL SELECT user_id, 'habits' FROM habits
  UNION ALL SELECT user_id, 'time_blocks' FROM time_blocks
  UNION ALL SELECT user_id, 'daily_records' FROM daily_records
  UNION ALL SELECT user_id, 'habit_changes' FROM habit_changes
  UNION ALL SELECT user_id, 'mark_changes' FROM mark_changes
  UNION ALL SELECT user_id, 'block_changes' FROM block_changes
  UNION ALL SELECT user_id, 'day_changes' FROM day_changes
  UNION ALL SELECT user_id, 'daily_import' FROM daily_import
  UNION ALL SELECT user_id, 'photo_uploads' FROM photo_uploads
  UNION ALL SELECT user_id, 'score_requests' FROM score_requests
),
counts AS (SELECT user_id, table_name, count(*) AS rows FROM owned WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT u.user_id, t.table_name, coalesce(c.rows, 0)::BIGINT AS rows
FROM (SELECT DISTINCT user_id FROM counts) u CROSS JOIN (SELECT DISTINCT table_name FROM counts) t
LEFT JOIN counts c ON c.user_id = u.user_id AND c.table_name = t.table_name
