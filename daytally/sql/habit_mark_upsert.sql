WITH
--@include bounds
c AS (SELECT DISTINCT * FROM mark_changes),
refs AS (SELECT DISTINCT user_id, habit_ref FROM c),
rt AS (SELECT user_id, habit_ref, regexp_replace(habit_ref, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ref FROM refs),
by_id AS (
  SELECT rt.user_id, rt.habit_ref, h.habit_id FROM rt JOIN habits h ON h.user_id = rt.user_id
   AND regexp_full_match(rt.ref, '[0-9]+') AND h.habit_id = TRY_CAST(rt.ref AS BIGINT)
),
by_name AS (
  SELECT rt.user_id, rt.habit_ref, min(h.habit_id) AS habit_id FROM rt JOIN habits h ON h.user_id = rt.user_id
   AND translate(h.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = translate(rt.ref, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY rt.user_id, rt.habit_ref
),
res AS (
  SELECT rt.user_id, rt.habit_ref, coalesce(i.habit_id, n.habit_id) AS habit_id
  FROM rt LEFT JOIN by_id i USING (user_id, habit_ref) LEFT JOIN by_name n USING (user_id, habit_ref)
),
t AS (
  SELECT c.seq, c.op, res.habit_id, h.start_date, CASE WHEN regexp_full_match(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 1) || '-' || lpad(split_part(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN length(regexp_replace(c.note, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 THEN regexp_replace(c.note, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS note, length(regexp_replace(c.note, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS nlen, b.hi AS as_of
  FROM c JOIN res USING (user_id, habit_ref) LEFT JOIN habits h ON h.habit_id = res.habit_id, bounds b
),
ok AS (
  SELECT * FROM t WHERE habit_id IS NOT NULL AND d IS NOT NULL
   AND (op = 'undo' OR (d <= as_of AND d >= start_date AND coalesce(nlen, 0) <= 500))
),
k AS (
  SELECT habit_id, d AS date, arg_max(op, seq) AS last_op,
    arg_max(op = 'done', seq) FILTER (WHERE op <> 'undo') AS last_done,
    max(seq) FILTER (WHERE op = 'undo') AS undo_seq
  FROM ok GROUP BY habit_id, d
),
n AS (
  SELECT k.habit_id, k.date, arg_max(o.note, o.seq) AS last_note
  FROM k JOIN ok o ON o.habit_id = k.habit_id AND o.d = k.date
  WHERE o.op <> 'undo' AND o.note IS NOT NULL AND o.seq > coalesce(k.undo_seq, -1)
  GROUP BY k.habit_id, k.date
)
SELECT k.habit_id, k.date, k.last_op <> 'undo' AS present,
  CASE WHEN k.last_op <> 'undo' THEN k.last_done END AS completed,
  CASE WHEN k.last_op <> 'undo' THEN coalesce(n.last_note, CASE WHEN k.undo_seq IS NULL THEN r.note END) END AS note
FROM k LEFT JOIN n USING (habit_id, date) LEFT JOIN habit_records r ON r.habit_id = k.habit_id AND r.date = k.date
