-- All recipients with their flags, by normalised address.
SELECT recipient_id, email, enabled, auto_alerts, manual_reports FROM alert_recipients
ORDER BY lower(regexp_replace(email, '\s+$', '')), recipient_id
