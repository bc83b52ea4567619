SELECT habit_id, user_id, name, description, schedule, start_date, archived
FROM habits WHERE NOT archived
