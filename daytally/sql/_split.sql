ts AS (SELECT * FROM feat2 WHERE productivity_score IS NOT NULL),
dd AS (SELECT date, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM ts) t),
cutp AS (SELECT min(date) FILTER (WHERE pos = n - greatest(1, round_even(n * 0.2, 0)) + 1) AS cut FROM dd),
