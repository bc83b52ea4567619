WITH refs AS (
  SELECT DISTINCT user_id, habit_ref FROM mark_changes
), t AS (
  SELECT user_id, habit_ref,
    regexp_replace(habit_ref, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ref
  FROM refs
), by_id AS (
  SELECT t.user_id, t.habit_ref, h.habit_id
  FROM t JOIN habits h ON h.user_id = t.user_id AND regexp_full_match(t.ref, '[0-9]+')
   AND h.habit_id = TRY_CAST(t.ref AS BIGINT)
), by_name AS (
  SELECT t.user_id, t.habit_ref, min(h.habit_id) AS habit_id
  FROM t JOIN habits h ON h.user_id = t.user_id
   AND translate(h.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(t.ref, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY t.user_id, t.habit_ref
)
SELECT t.user_id, t.habit_ref, coalesce(i.habit_id, n.habit_id) AS habit_id,
  CASE WHEN i.habit_id IS NOT NULL THEN 'id' WHEN n.habit_id IS NOT NULL THEN 'name' END AS matched_by
FROM t LEFT JOIN by_id i USING (user_id, habit_ref) LEFT JOIN by_name n USING (user_id, habit_ref)
