u AS (SELECT DISTINCT * FROM photo_uploads),
p AS (
  SELECT u.*, regexp_extract(source_path, '([^/]*)$', 1) AS fname, regexp_replace(caption, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cap,
    EXISTS (SELECT 1 FROM daily_records r WHERE r.user_id = u.user_id AND r.date = u.date) AS has_rec
  FROM u
),
p2 AS (
  SELECT *, CASE WHEN strpos(fname, '.') > 0 THEN fname[length(fname) - strpos(reverse(fname), '.') + 1:] ELSE '' END AS suffix,
    CASE WHEN strpos(fname, '.') > 0 THEN fname[:length(fname) - strpos(reverse(fname), '.')] ELSE fname END AS stem
  FROM p
),
p3 AS (
  SELECT *, CASE WHEN lower(suffix) NOT IN ('.jpg', '.jpeg', '.png', '.gif', '.webp', '.heic', '.bmp') THEN 'not an image file'
    WHEN size_bytes > 26214400 THEN 'file is larger than 25 MiB'
    WHEN NOT has_rec THEN 'no daily record for that day'
    WHEN length(cap) > 300 THEN 'caption is longer than 300 characters' END AS reject_reason
  FROM p2
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY upload_id) AS rn FROM p3 WHERE reject_reason IS NULL
),
walk AS (
  SELECT user_id, date, rn, upload_id, fname AS chosen, [fname] AS taken FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.user_id, o.date, o.rn, o.upload_id, c.chosen, list_append(w.taken, c.chosen)
  FROM walk w JOIN ordered o ON o.user_id = w.user_id AND o.date = w.date AND o.rn = w.rn + 1,
  LATERAL (SELECT CASE WHEN k = 0 THEN o.fname ELSE o.stem || '_' || k || o.suffix END AS chosen
           FROM range(0, len(w.taken) + 1) r(k)
           WHERE NOT list_contains(w.taken, CASE WHEN k = 0 THEN o.fname ELSE o.stem || '_' || k || o.suffix END)
           ORDER BY k LIMIT 1) c
),
manifest AS (
  SELECT p3.upload_id, p3.user_id, p3.date,
    CASE WHEN w.chosen IS NOT NULL THEN strftime(p3.date, '%Y-%m-%d') || '/' || w.chosen END AS stored_path,
    CASE WHEN p3.reject_reason IS NULL AND length(p3.cap) > 0 THEN p3.cap END AS caption, p3.reject_reason
  FROM p3 LEFT JOIN walk w USING (upload_id)
),
