WITH
--@include imports
x AS (SELECT 1)
SELECT user_id, rows, fatal, failed_rows FROM checks
