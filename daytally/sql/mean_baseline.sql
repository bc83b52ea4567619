WITH
--@include imports
--@include file_frame
--@include features
--@include split
x AS (SELECT 1),
tm AS (SELECT avg(productivity_score) AS m FROM ts, cutp WHERE ts.date < cutp.cut),
te AS (SELECT productivity_score AS y FROM ts, cutp WHERE ts.date >= cutp.cut)
SELECT any_value(tm.m) AS train_mean, count(*)::BIGINT AS n, avg(abs(y - tm.m)) AS mae, sqrt(avg((y - tm.m) ^ 2)) AS rmse,
  CASE WHEN count(*) >= 2 AND max(y) > min(y) THEN 1 - sum((y - tm.m) ^ 2) / sum((y - (SELECT avg(y) FROM te)) ^ 2) END AS r2
FROM te, tm
