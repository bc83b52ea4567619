SELECT r.habit_id, h.user_id, h.name, r.date, r.completed, r.note
FROM habit_records r JOIN habits h USING (habit_id)
