WITH users AS (SELECT DISTINCT min(login_id) AS user_id FROM (SELECT DISTINCT * FROM user_logins) t GROUP BY user_name)
SELECT 'habits' AS table_name, 'unique_name' AS rule, ((SELECT count(*) FROM habits) - (SELECT count(*) FROM (SELECT DISTINCT user_id, name FROM habits)))::BIGINT AS violations
UNION ALL SELECT 'habits', 'schedule', (SELECT count(*) FROM habits WHERE schedule IS NULL OR schedule NOT IN ('daily', 'weekdays', 'weekends'))::BIGINT
UNION ALL SELECT 'habits', 'user', (SELECT count(*) FROM habits WHERE user_id NOT IN (SELECT user_id FROM users))::BIGINT
UNION ALL SELECT 'habit_records', 'unique_key', ((SELECT count(*) FROM habit_records) - (SELECT count(*) FROM (SELECT DISTINCT habit_id, date FROM habit_records)))::BIGINT
UNION ALL SELECT 'habit_records', 'habit', (SELECT count(*) FROM habit_records WHERE habit_id NOT IN (SELECT habit_id FROM habits))::BIGINT
UNION ALL SELECT 'habit_records', 'owner', (SELECT count(*) FROM habit_records r JOIN habits h USING (habit_id) WHERE r.user_id <> h.user_id)::BIGINT
UNION ALL SELECT 'time_blocks', 'unique_id', ((SELECT count(*) FROM time_blocks) - (SELECT count(DISTINCT block_id) FROM time_blocks))::BIGINT
UNION ALL SELECT 'time_blocks', 'time_order', (SELECT count(*) FROM time_blocks WHERE end_min <= start_min)::BIGINT
UNION ALL SELECT 'time_blocks', 'category', (SELECT count(*) FROM time_blocks WHERE category NOT IN ('study', 'deep_work', 'work', 'exercise', 'admin', 'personal', 'other'))::BIGINT
UNION ALL SELECT 'time_blocks', 'priority', (SELECT count(*) FROM time_blocks WHERE NOT priority BETWEEN 1 AND 3)::BIGINT
UNION ALL SELECT 'time_blocks', 'user', (SELECT count(*) FROM time_blocks WHERE user_id NOT IN (SELECT user_id FROM users))::BIGINT
UNION ALL SELECT 'daily_records', 'unique_key', ((SELECT count(*) FROM daily_records) - (SELECT count(*) FROM (SELECT DISTINCT user_id, date FROM daily_records)))::BIGINT
UNION ALL SELECT 'daily_records', 'range', (SELECT count(*) FROM daily_records WHERE NOT sleep_hours BETWEEN 0 AND 24 OR NOT energy_level BETWEEN 1 AND 10 OR NOT mood_score BETWEEN 1 AND 10 OR NOT exercise_minutes BETWEEN 0 AND 1440 OR interruptions < 0 OR NOT productivity_score BETWEEN 0 AND 100)::BIGINT
UNION ALL SELECT 'daily_records', 'user', (SELECT count(*) FROM daily_records WHERE user_id NOT IN (SELECT user_id FROM users))::BIGINT
