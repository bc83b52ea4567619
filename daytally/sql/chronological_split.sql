WITH
--@include imports
--@include file_frame
--@include features
--@include split
x AS (SELECT 1)
SELECT user_id, date, CASE WHEN date < cut THEN 'train' ELSE 'test' END AS split, cut FROM ts, cutp
