WITH
--@include facts
tot AS (
  SELECT user_id,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study' AND completed), 0) / 60.0, 4) AS study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'study'), 0) / 60.0, 4) AS planned_study_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work' AND completed), 0) / 60.0, 4) AS deep_work_hours,
    round(coalesce(sum(end_min - start_min) FILTER (WHERE category = 'deep_work'), 0) / 60.0, 4) AS planned_deep_work_hours
  FROM time_blocks GROUP BY user_id
),
pu AS (
  SELECT user_id, avg(deep_work_hours) AS avg_deep_work, avg(study_hours) AS avg_study,
    arg_max(date, (deep_work_hours, -epoch(date))) AS top_deep_work_day,
    max(deep_work_hours) AS top_deep_work_hours,
    count(*) FILTER (WHERE productivity_score IS NOT NULL) AS n,
    stddev_samp(deep_work_hours) FILTER (WHERE productivity_score IS NOT NULL) AS sdx,
    stddev_samp(productivity_score) FILTER (WHERE productivity_score IS NOT NULL) AS sdy,
    corr(deep_work_hours, productivity_score) FILTER (WHERE productivity_score IS NOT NULL) AS r
  FROM facts GROUP BY user_id
)
SELECT p.user_id,
  coalesce(t.study_hours, 0.0) AS study_hours, coalesce(t.planned_study_hours, 0.0) AS planned_study_hours,
  coalesce(t.deep_work_hours, 0.0) AS deep_work_hours, coalesce(t.planned_deep_work_hours, 0.0) AS planned_deep_work_hours,
  p.avg_deep_work, p.avg_study, p.top_deep_work_day, p.top_deep_work_hours,
  CASE WHEN p.n >= 5 AND p.sdx > 0 AND p.sdy > 0 THEN p.r END AS deep_work_score_corr
FROM pu p LEFT JOIN tot t USING (user_id)
