SELECT user_name, min(login_id) AS user_id, arg_min(login_at, login_id) AS first_login_at,
  max(login_at) AS last_login_at, count(*)::BIGINT AS logins
FROM (SELECT DISTINCT * FROM user_logins) t GROUP BY user_name
