WITH
--@include imports
--@include file_frame
--@include features
--@include split
--@include folds
--@include fits
x AS (SELECT 1)
SELECT fit, feature, median FROM meds
