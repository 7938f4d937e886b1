-- Per run: recipients reached, recipients that only failed, and the attempt time range.
WITH d AS (SELECT DISTINCT * FROM deliveries),
r AS (
  SELECT run_id, recipient_id, MIN(type) AS type, bool_or(error IS NULL) AS sent,
         bool_or(error IS NOT NULL) AS failed, MIN(attempted_at) AS f, MAX(attempted_at) AS l
  FROM d GROUP BY 1, 2
)
SELECT run_id, MIN(type) AS type, COUNT(*) FILTER (WHERE sent) AS total_sent,
       COUNT(*) FILTER (WHERE failed AND NOT sent) AS total_failed,
       MIN(f) AS first_attempt, MAX(l) AS last_attempt
FROM r GROUP BY run_id
