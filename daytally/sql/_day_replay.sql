WITH RECURSIVE
--@include bounds
c AS (SELECT DISTINCT * FROM day_changes WHERE op = 'record'),
t AS (
  SELECT seq, user_id, CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 1) || '-' || lpad(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS d, coalesce(clear, []) AS cl,
    CASE WHEN regexp_full_match(regexp_replace(sleep_hours, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(sleep_hours, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v_sleep_hours, sleep_hours IS NOT NULL AS g_sleep_hours, CASE WHEN regexp_full_match(regexp_replace(energy_level, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(energy_level, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v_energy_level, energy_level IS NOT NULL AS g_energy_level, CASE WHEN regexp_full_match(regexp_replace(mood_score, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(mood_score, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v_mood_score, mood_score IS NOT NULL AS g_mood_score, CASE WHEN regexp_full_match(regexp_replace(exercise_minutes, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(exercise_minutes, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v_exercise_minutes, exercise_minutes IS NOT NULL AS g_exercise_minutes, CASE WHEN regexp_full_match(regexp_replace(interruptions, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(interruptions, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v_interruptions, interruptions IS NOT NULL AS g_interruptions, CASE WHEN regexp_full_match(regexp_replace(productivity_score, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(productivity_score, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v_productivity_score, productivity_score IS NOT NULL AS g_productivity_score, regexp_replace(journal, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS jt, journal IS NOT NULL AS jraw
  FROM c
),
f AS (
  SELECT t.*, b.hi AS as_of,
    g_sleep_hours AND (v_sleep_hours IS NULL OR NOT v_sleep_hours BETWEEN 0 AND 24) AS bad_sleep_hours,
    g_energy_level AND (v_energy_level IS NULL OR NOT v_energy_level BETWEEN 1 AND 10 OR v_energy_level <> floor(v_energy_level)) AS bad_energy_level,
    g_mood_score AND (v_mood_score IS NULL OR NOT v_mood_score BETWEEN 1 AND 10 OR v_mood_score <> floor(v_mood_score)) AS bad_mood_score,
    g_exercise_minutes AND (v_exercise_minutes IS NULL OR NOT v_exercise_minutes BETWEEN 0 AND 1440) AS bad_exercise_minutes,
    g_interruptions AND (v_interruptions IS NULL OR NOT v_interruptions BETWEEN 0 AND 500 OR v_interruptions <> floor(v_interruptions)) AS bad_interruptions,
    g_productivity_score AND (v_productivity_score IS NULL OR NOT v_productivity_score BETWEEN 0 AND 100) AS bad_productivity_score,
    jraw AND length(jt) > 20000 AS bad_journal,
    len(list_filter(cl, lambda x: x NOT IN ('sleep_hours', 'energy_level', 'mood_score', 'exercise_minutes', 'interruptions', 'productivity_score', 'journal'))) > 0 AS unknown,
    len(list_intersect(list_filter([CASE WHEN g_sleep_hours THEN 'sleep_hours' END, CASE WHEN g_energy_level THEN 'energy_level' END, CASE WHEN g_mood_score THEN 'mood_score' END, CASE WHEN g_exercise_minutes THEN 'exercise_minutes' END, CASE WHEN g_interruptions THEN 'interruptions' END, CASE WHEN g_productivity_score THEN 'productivity_score' END, CASE WHEN jraw THEN 'journal' END], lambda x: x IS NOT NULL), cl)) > 0 AS both_given,
    (g_sleep_hours::INT + g_energy_level::INT + g_mood_score::INT + g_exercise_minutes::INT + g_interruptions::INT + g_productivity_score::INT + (jraw AND length(jt) > 0)::INT) = 0 AND len(cl) = 0 AND NOT (jraw AND length(jt) = 0) AS nothing
  FROM t, bounds b
),
x AS (SELECT *, CASE WHEN d IS NULL THEN 'date is invalid' WHEN d > as_of THEN 'date is in the future' WHEN bad_sleep_hours THEN 'sleep_hours is not a number in 0-24' WHEN bad_energy_level THEN 'energy_level is not a number in 1-10 (whole)' WHEN bad_mood_score THEN 'mood_score is not a number in 1-10 (whole)' WHEN bad_exercise_minutes THEN 'exercise_minutes is not a number in 0-1440' WHEN bad_interruptions THEN 'interruptions is not a number in 0-500 (whole)' WHEN bad_productivity_score THEN 'productivity_score is not a number in 0-100' WHEN bad_journal THEN 'journal is longer than 20,000 characters' WHEN unknown THEN 'clear names an unknown field' WHEN both_given THEN 'a field is both given and cleared' WHEN nothing THEN 'the patch sets and clears nothing' END AS reason FROM f),
rec AS (
  SELECT seq, 'record' AS op, user_id, d AS date, reason IS NULL AS valid,
    CASE WHEN g_sleep_hours AND NOT bad_sleep_hours THEN v_sleep_hours END AS n_sleep_hours, g_sleep_hours AS gv_sleep_hours, list_contains(cl, 'sleep_hours') AS cl_sleep_hours,
    CASE WHEN g_energy_level AND NOT bad_energy_level THEN CAST(v_energy_level AS INT) END AS n_energy_level, g_energy_level AS gv_energy_level, list_contains(cl, 'energy_level') AS cl_energy_level,
    CASE WHEN g_mood_score AND NOT bad_mood_score THEN CAST(v_mood_score AS INT) END AS n_mood_score, g_mood_score AS gv_mood_score, list_contains(cl, 'mood_score') AS cl_mood_score,
    CASE WHEN g_exercise_minutes AND NOT bad_exercise_minutes THEN v_exercise_minutes END AS n_exercise_minutes, g_exercise_minutes AS gv_exercise_minutes, list_contains(cl, 'exercise_minutes') AS cl_exercise_minutes,
    CASE WHEN g_interruptions AND NOT bad_interruptions THEN CAST(v_interruptions AS INT) END AS n_interruptions, g_interruptions AS gv_interruptions, list_contains(cl, 'interruptions') AS cl_interruptions,
    CASE WHEN g_productivity_score AND NOT bad_productivity_score THEN v_productivity_score END AS n_productivity_score, g_productivity_score AS gv_productivity_score, list_contains(cl, 'productivity_score') AS cl_productivity_score,
    CASE WHEN NOT bad_journal AND length(jt) > 0 THEN jt END AS n_journal, (jraw AND length(jt) > 0) AS gv_journal, (list_contains(cl, 'journal') OR (jraw AND length(jt) = 0)) AS cl_journal
  FROM x
),
dels AS (
  SELECT seq, 'delete' AS op, user_id, dd AS date, dd IS NOT NULL AND dd <= as_of AS valid,
    NULL AS n_sleep_hours, false AS gv_sleep_hours, false AS cl_sleep_hours,
    NULL AS n_energy_level, false AS gv_energy_level, false AS cl_energy_level,
    NULL AS n_mood_score, false AS gv_mood_score, false AS cl_mood_score,
    NULL AS n_exercise_minutes, false AS gv_exercise_minutes, false AS cl_exercise_minutes,
    NULL AS n_interruptions, false AS gv_interruptions, false AS cl_interruptions,
    NULL AS n_productivity_score, false AS gv_productivity_score, false AS cl_productivity_score,
    NULL AS n_journal, false AS gv_journal, false AS cl_journal
  FROM (SELECT c2.*, CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 1) || '-' || lpad(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS dd, b.hi AS as_of FROM (SELECT DISTINCT * FROM day_changes WHERE op = 'delete') c2, bounds b) t
),
allc AS (SELECT * FROM rec UNION ALL SELECT * FROM dels),
ok AS (SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY seq) AS rn FROM allc WHERE valid),
seed AS (
  SELECT k.user_id, k.date, r.user_id IS NOT NULL AS ex, r.sleep_hours AS s_sleep_hours, r.energy_level AS s_energy_level, r.mood_score AS s_mood_score, r.exercise_minutes AS s_exercise_minutes, r.interruptions AS s_interruptions, r.productivity_score AS s_productivity_score, r.journal AS s_journal
  FROM (SELECT DISTINCT user_id, date FROM ok) k LEFT JOIN daily_records r USING (user_id, date)
),
walk(user_id, date, rn, seq, accepted, ex, s_sleep_hours, s_energy_level, s_mood_score, s_exercise_minutes, s_interruptions, s_productivity_score, s_journal, existed) AS (
  SELECT o.user_id, o.date, o.rn, o.seq, CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.ex WHEN o.op = 'delete' THEN false ELSE true END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.s_sleep_hours WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.s_energy_level WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.s_mood_score WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.s_exercise_minutes WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.s_interruptions WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.s_productivity_score WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN s.ex ELSE NOT (NOT s.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN s.ex THEN s.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN s.ex THEN s.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN s.ex THEN s.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN s.ex THEN s.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN s.ex THEN s.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN s.ex THEN s.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END) IS NULL) END) THEN s.s_journal WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN s.ex THEN s.s_journal END END, s.ex
  FROM ok o JOIN seed s USING (user_id, date) WHERE o.rn = 1
  UNION ALL
  SELECT o.user_id, o.date, o.rn, o.seq, CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.ex WHEN o.op = 'delete' THEN false ELSE true END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.s_sleep_hours WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.s_energy_level WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.s_mood_score WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.s_exercise_minutes WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.s_interruptions WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.s_productivity_score WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END END, CASE WHEN NOT (CASE WHEN o.op = 'delete' THEN w.ex ELSE NOT (NOT w.ex AND (CASE WHEN o.cl_sleep_hours THEN NULL WHEN o.gv_sleep_hours THEN o.n_sleep_hours WHEN w.ex THEN w.s_sleep_hours END) IS NULL AND (CASE WHEN o.cl_energy_level THEN NULL WHEN o.gv_energy_level THEN o.n_energy_level WHEN w.ex THEN w.s_energy_level END) IS NULL AND (CASE WHEN o.cl_mood_score THEN NULL WHEN o.gv_mood_score THEN o.n_mood_score WHEN w.ex THEN w.s_mood_score END) IS NULL AND (CASE WHEN o.cl_exercise_minutes THEN NULL WHEN o.gv_exercise_minutes THEN o.n_exercise_minutes WHEN w.ex THEN w.s_exercise_minutes END) IS NULL AND (CASE WHEN o.cl_interruptions THEN NULL WHEN o.gv_interruptions THEN o.n_interruptions WHEN w.ex THEN w.s_interruptions END) IS NULL AND (CASE WHEN o.cl_productivity_score THEN NULL WHEN o.gv_productivity_score THEN o.n_productivity_score WHEN w.ex THEN w.s_productivity_score END) IS NULL AND (CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END) IS NULL) END) THEN w.s_journal WHEN o.op = 'delete' THEN NULL ELSE CASE WHEN o.cl_journal THEN NULL WHEN o.gv_journal THEN o.n_journal WHEN w.ex THEN w.s_journal END END, w.existed
  FROM walk w JOIN ok o ON o.user_id = w.user_id AND o.date = w.date AND o.rn = w.rn + 1
),
final AS (SELECT w.* FROM walk w JOIN (SELECT user_id, date, max(rn) AS rn FROM ok GROUP BY user_id, date) m USING (user_id, date, rn)),
