WITH
--@include imports
--@include file_frame
--@include features
x AS (SELECT 1)
SELECT user_id, date, (day_of_week = 0)::DOUBLE AS day_of_week_0, (day_of_week = 1)::DOUBLE AS day_of_week_1, (day_of_week = 2)::DOUBLE AS day_of_week_2, (day_of_week = 3)::DOUBLE AS day_of_week_3, (day_of_week = 4)::DOUBLE AS day_of_week_4, (day_of_week = 5)::DOUBLE AS day_of_week_5, (day_of_week = 6)::DOUBLE AS day_of_week_6 FROM feat2 WHERE productivity_score IS NOT NULL
