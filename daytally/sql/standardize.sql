WITH
--@include imports
--@include file_frame
--@include features
--@include split
--@include folds
--@include fits
x AS (SELECT 1)
SELECT l.fit, l.feature, avg(coalesce(l.value, m.median)) AS mean,
  CASE WHEN stddev_pop(coalesce(l.value, m.median)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(l.value, m.median)) END AS scale
FROM lng l JOIN meds m USING (fit, feature) GROUP BY l.fit, l.feature
