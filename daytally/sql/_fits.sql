fits AS (SELECT CAST(fold AS VARCHAR) AS fit, train_end FROM fb UNION ALL SELECT 'final', DATE '9999-12-31'),
lng AS (
  SELECT fits.fit, 'sleep_hours' AS feature, sleep_hours::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'energy_level' AS feature, energy_level::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'habits_planned' AS feature, habits_planned::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'planned_task_hours' AS feature, planned_task_hours::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'planned_study_hours' AS feature, planned_study_hours::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'planned_deep_work_hours' AS feature, planned_deep_work_hours::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'is_weekend' AS feature, is_weekend::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'prev_productivity_score' AS feature, prev_productivity_score::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'prev_habit_completion_rate' AS feature, prev_habit_completion_rate::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
  UNION ALL
  SELECT fits.fit, 'rolling_7d_productivity' AS feature, rolling_7d_productivity::DOUBLE AS value FROM tr JOIN fits ON tr.date <= fits.train_end
),
meds AS (SELECT fit, feature, median(value)::DOUBLE AS median FROM lng WHERE value IS NOT NULL GROUP BY fit, feature),
