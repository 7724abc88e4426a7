WITH events AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_email ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT log_id, request_id, ts, stage, lower(user_email) AS user_email FROM search_log)
    WHERE user_email IS NOT NULL
)
SELECT user_email, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT request_id) AS requests,
       count(*) FILTER (stage = 'interpret') AS interpretations, count(*) FILTER (stage = 'execute') AS executions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_email ORDER BY ts) AS session FROM events)
GROUP BY user_email, session
