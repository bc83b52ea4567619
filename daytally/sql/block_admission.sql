WITH RECURSIVE c AS (SELECT DISTINCT * FROM block_changes WHERE op = 'add'),
t AS (
  SELECT seq, block_id, user_id, CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 1) || '-' || lpad(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS d, CASE WHEN regexp_full_match(regexp_replace(start_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,2}:[0-9]{1,2}') AND CAST(split_part(regexp_replace(start_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 1) AS INT) BETWEEN 0 AND 23 AND CAST(split_part(regexp_replace(start_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 2) AS INT) BETWEEN 0 AND 59 THEN CAST(split_part(regexp_replace(start_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 1) AS INT) * 60 + CAST(split_part(regexp_replace(start_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 2) AS INT) END AS s, CASE WHEN regexp_full_match(regexp_replace(end_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,2}:[0-9]{1,2}') AND CAST(split_part(regexp_replace(end_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 1) AS INT) BETWEEN 0 AND 23 AND CAST(split_part(regexp_replace(end_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 2) AS INT) BETWEEN 0 AND 59 THEN CAST(split_part(regexp_replace(end_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 1) AS INT) * 60 + CAST(split_part(regexp_replace(end_time, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ':', 2) AS INT) END AS e,
    task_name IS NULL AS notask, regexp_replace(task_name, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS task,
    coalesce(CASE WHEN category IS NOT NULL THEN translate(lower(regexp_replace(category, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '- ', '__') END, 'other') AS cat,
    CASE WHEN priority IS NULL THEN 2.0 ELSE CASE WHEN regexp_full_match(regexp_replace(priority, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(priority, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END END AS pri
  FROM c
),
f AS (
  SELECT *, d IS NULL AS b1, s IS NULL AS b2, e IS NULL AS b3, s IS NOT NULL AND e IS NOT NULL AND e <= s AS b4,
    notask OR NOT length(task) BETWEEN 1 AND 120 AS b5,
    cat NOT IN ('study', 'deep_work', 'work', 'exercise', 'admin', 'personal', 'other') AS b6,
    pri IS NULL OR pri <> floor(pri) OR NOT pri BETWEEN 1 AND 3 AS b7
  FROM t
),
x AS (
  SELECT *, CASE WHEN b1 THEN 'date is invalid' WHEN b2 THEN 'start time is not a valid HH:MM'
    WHEN b3 THEN 'end time is not a valid HH:MM' WHEN b4 THEN 'end time must be after start time'
    WHEN b5 THEN 'task name must be 1-120 characters' WHEN b6 THEN 'unknown category'
    WHEN b7 THEN 'priority must be 1, 2 or 3' END AS reason
  FROM f
),
vb AS (SELECT seq, block_id, user_id, d AS date, s AS start_min, e AS end_min, reason IS NULL AS valid FROM x),
req AS (
  SELECT v.*, row_number() OVER (PARTITION BY user_id, date ORDER BY seq) AS rn
  FROM vb v WHERE valid AND block_id NOT IN (SELECT block_id FROM time_blocks)
),
seed AS (
  SELECT k.user_id, k.date, coalesce(list({'s': b.start_min, 'e': b.end_min}) FILTER (WHERE b.block_id IS NOT NULL), []) AS kept
  FROM (SELECT DISTINCT user_id, date FROM req) k LEFT JOIN time_blocks b ON b.user_id = k.user_id AND b.date = k.date
  GROUP BY k.user_id, k.date
),
walk AS (
  SELECT r.user_id, r.date, r.rn, r.seq, r.block_id,
    NOT list_bool_or(list_transform(s.kept, lambda k: r.start_min < k.e AND k.s < r.end_min)) AS admitted,
    CASE WHEN list_bool_or(list_transform(s.kept, lambda k: r.start_min < k.e AND k.s < r.end_min)) THEN s.kept
         ELSE list_append(s.kept, {'s': r.start_min, 'e': r.end_min}) END AS kept
  FROM req r JOIN seed s USING (user_id, date) WHERE r.rn = 1
  UNION ALL
  SELECT r.user_id, r.date, r.rn, r.seq, r.block_id,
    NOT coalesce(list_bool_or(list_transform(w.kept, lambda k: r.start_min < k.e AND k.s < r.end_min)), false),
    CASE WHEN coalesce(list_bool_or(list_transform(w.kept, lambda k: r.start_min < k.e AND k.s < r.end_min)), false) THEN w.kept
         ELSE list_append(w.kept, {'s': r.start_min, 'e': r.end_min}) END
  FROM walk w JOIN req r ON r.user_id = w.user_id AND r.date = w.date AND r.rn = w.rn + 1
)
SELECT seq, block_id, user_id, date, coalesce(admitted, true) AS admitted FROM walk
