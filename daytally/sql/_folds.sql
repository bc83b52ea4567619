tr AS (SELECT ts.* FROM ts, cutp WHERE ts.date < cutp.cut),
td AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM tr) t),
kk AS (SELECT any_value(n) AS n, least(5, any_value(n) - 1) AS k FROM td),
fi AS (SELECT i AS fold, n, k, n // (k + 1) AS size FROM kk, range(0, 5) r(i) WHERE i < k),
fb AS (SELECT fi.fold::INT AS fold,
   (SELECT date FROM td WHERE pos = n - (k - fold) * size - 1) AS train_end,
   (SELECT date FROM td WHERE pos = n - (k - fold) * size) AS valid_start,
   (SELECT date FROM td WHERE pos = n - (k - fold - 1) * size - 1) AS valid_end FROM fi),
