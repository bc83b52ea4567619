WITH
--@include bounds
c AS (SELECT DISTINCT * FROM habit_changes WHERE op IN ('add', 'edit')),
t AS (
  SELECT seq, op, name IS NOT NULL AS ng, regexp_replace(name, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n, description IS NOT NULL AS dg, regexp_replace(description, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d,
    schedule IS NOT NULL AS sg, translate(lower(regexp_replace(schedule, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '- ', '__') AS s, start_date IS NOT NULL AS stg, CASE WHEN regexp_full_match(regexp_replace(start_date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(start_date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 1) || '-' || lpad(split_part(regexp_replace(start_date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_replace(start_date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS sd
  FROM c
),
r AS (
  SELECT t.*, b.hi AS as_of,
    CASE WHEN op = 'add' THEN NOT ng OR NOT length(n) BETWEEN 1 AND 80 ELSE ng AND NOT length(n) BETWEEN 1 AND 80 END AS bad_name,
    dg AND length(d) > 500 AS bad_desc,
    sg AND s NOT IN ('daily', 'weekdays', 'weekends') AS bad_sched,
    stg AND (sd IS NULL OR sd > b.hi) AS bad_start
  FROM t, bounds b
),
x AS (
  SELECT *, CASE WHEN bad_name THEN 'name must be 1-80 characters'
    WHEN bad_desc THEN 'description is longer than 500 characters'
    WHEN bad_sched THEN 'schedule must be daily, weekdays or weekends'
    WHEN bad_start THEN 'start date is invalid or in the future' END AS reason
  FROM r
)
SELECT seq, op,
  CASE WHEN ng AND NOT bad_name THEN n END AS name,
  CASE WHEN NOT bad_desc AND length(d) > 0 THEN d END AS description,
  CASE WHEN NOT sg AND op = 'add' THEN 'daily' WHEN NOT bad_sched THEN s END AS schedule,
  CASE WHEN NOT stg AND op = 'add' THEN as_of WHEN NOT bad_start THEN sd END AS start_date,
  reason IS NULL AS valid, reason
FROM x
