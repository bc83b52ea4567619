WITH reg AS (SELECT user_name, min(login_id) AS user_id FROM (SELECT DISTINCT * FROM user_logins) t GROUP BY user_name),
ids AS (SELECT min(user_id) AS user_id FROM reg),
names AS (SELECT user_name FROM reg WHERE user_id IN (SELECT user_id FROM ids))
SELECT 'habits' AS table_name, (SELECT count(*) FROM habits)::BIGINT AS rows_before, (SELECT count(*) FROM habits WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM habits WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'habit_records' AS table_name, (SELECT count(*) FROM habit_records)::BIGINT AS rows_before, (SELECT count(*) FROM habit_records WHERE user_id IN (SELECT user_id FROM ids) OR habit_id IN (SELECT habit_id FROM habits WHERE user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_removed, (SELECT count(*) FROM habit_records WHERE NOT (user_id IN (SELECT user_id FROM ids) OR habit_id IN (SELECT habit_id FROM habits WHERE user_id IN (SELECT user_id FROM ids))))::BIGINT AS rows_after
UNION ALL
SELECT 'time_blocks' AS table_name, (SELECT count(*) FROM time_blocks)::BIGINT AS rows_before, (SELECT count(*) FROM time_blocks WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM time_blocks WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'daily_records' AS table_name, (SELECT count(*) FROM daily_records)::BIGINT AS rows_before, (SELECT count(*) FROM daily_records WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM daily_records WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'user_logins' AS table_name, (SELECT count(*) FROM user_logins)::BIGINT AS rows_before, (SELECT count(*) FROM user_logins WHERE user_name IN (SELECT user_name FROM names))::BIGINT AS rows_removed, (SELECT count(*) FROM user_logins WHERE NOT (user_name IN (SELECT user_name FROM names)))::BIGINT AS rows_after
UNION ALL
SELECT 'habit_changes' AS table_name, (SELECT count(*) FROM habit_changes)::BIGINT AS rows_before, (SELECT count(*) FROM habit_changes WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM habit_changes WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'mark_changes' AS table_name, (SELECT count(*) FROM mark_changes)::BIGINT AS rows_before, (SELECT count(*) FROM mark_changes WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM mark_changes WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'block_changes' AS table_name, (SELECT count(*) FROM block_changes)::BIGINT AS rows_before, (SELECT count(*) FROM block_changes WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM block_changes WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'day_changes' AS table_name, (SELECT count(*) FROM day_changes)::BIGINT AS rows_before, (SELECT count(*) FROM day_changes WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM day_changes WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'daily_import' AS table_name, (SELECT count(*) FROM daily_import)::BIGINT AS rows_before, (SELECT count(*) FROM daily_import WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM daily_import WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'photo_uploads' AS table_name, (SELECT count(*) FROM photo_uploads)::BIGINT AS rows_before, (SELECT count(*) FROM photo_uploads WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM photo_uploads WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
UNION ALL
SELECT 'score_requests' AS table_name, (SELECT count(*) FROM score_requests)::BIGINT AS rows_before, (SELECT count(*) FROM score_requests WHERE user_id IN (SELECT user_id FROM ids))::BIGINT AS rows_removed, (SELECT count(*) FROM score_requests WHERE NOT (user_id IN (SELECT user_id FROM ids)))::BIGINT AS rows_after
