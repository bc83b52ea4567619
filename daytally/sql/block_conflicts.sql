SELECT a.block_id, a.user_id, a.date,
  count(*)::BIGINT AS conflicts,
  arg_min(b.block_id, (b.start_min, b.block_id)) AS first_conflict_id
FROM time_blocks a JOIN time_blocks b
  ON a.user_id = b.user_id AND a.date = b.date AND a.block_id <> b.block_id
 AND a.start_min < b.end_min AND b.start_min < a.end_min
GROUP BY a.block_id, a.user_id, a.date
