WITH
--@include bounds
c AS (SELECT DISTINCT * FROM mark_changes WHERE op IN ('done', 'missed')),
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
  SELECT c.seq, c.user_id, res.habit_id, h.start_date, CASE WHEN regexp_full_match(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 1) || '-' || lpad(split_part(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_replace(c.date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS d, c.op,
    c.note IS NOT NULL AS notegiven, regexp_replace(c.note, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS nt, b.hi AS as_of
  FROM c JOIN res USING (user_id, habit_ref) LEFT JOIN habits h ON h.habit_id = res.habit_id, bounds b
),
x AS (
  SELECT *, notegiven AND length(nt) > 500 AS bad_note,
    CASE WHEN habit_id IS NULL THEN 'habit not found' WHEN d IS NULL THEN 'date is invalid'
      WHEN d > as_of THEN 'date is in the future' WHEN d < start_date THEN 'date is before the habit''s start date'
      WHEN notegiven AND length(nt) > 500 THEN 'note is longer than 500 characters' END AS reason
  FROM t
)
SELECT seq, user_id, habit_id, d AS date, op = 'done' AS completed,
  CASE WHEN NOT bad_note AND length(nt) > 0 THEN nt END AS note, reason IS NULL AS valid, reason
FROM x
