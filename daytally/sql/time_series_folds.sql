WITH
--@include imports
--@include file_frame
--@include features
--@include split
--@include folds
x AS (SELECT 1)
SELECT fold, train_end, valid_start, valid_end,
  (SELECT count(*) FROM tr WHERE tr.date <= fb.train_end)::BIGINT AS train_rows,
  (SELECT count(*) FROM tr WHERE tr.date BETWEEN fb.valid_start AND fb.valid_end)::BIGINT AS valid_rows
FROM fb
