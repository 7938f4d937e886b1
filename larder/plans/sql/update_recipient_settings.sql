-- Recipients after the last settings change of each.
WITH u AS (
  SELECT recipient_id, arg_max(enabled, seq) AS e, arg_max(auto_alerts, seq) AS a,
         arg_max(manual_reports, seq) AS m, MAX(seq) AS s
  FROM recipient_updates GROUP BY recipient_id
)
SELECT r.recipient_id, r.email,
       CASE WHEN u.s IS NULL THEN r.enabled ELSE u.e END AS enabled,
       CASE WHEN u.s IS NULL THEN r.auto_alerts ELSE u.a END AS auto_alerts,
       CASE WHEN u.s IS NULL THEN r.manual_reports ELSE u.m END AS manual_reports
FROM alert_recipients r LEFT JOIN u ON u.recipient_id = r.recipient_id
