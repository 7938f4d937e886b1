-- Per send run: addresses reached and failures, repeated outcomes counted once.
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT run_id, MIN(type) AS type,
       COALESCE(list_sort(list(DISTINCT email) FILTER (WHERE error IS NULL)), []) AS sent_to,
       COALESCE(list_sort(list(DISTINCT {'email': email, 'error': error}) FILTER (WHERE error IS NOT NULL)), []) AS failed,
       CAST(COUNT(DISTINCT email) FILTER (WHERE error IS NULL) AS INTEGER) AS total_sent,
       CAST(COUNT(DISTINCT (email, error)) FILTER (WHERE error IS NOT NULL) AS INTEGER) AS total_failed
FROM d GROUP BY run_id
