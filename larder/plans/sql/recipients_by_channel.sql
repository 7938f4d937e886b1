-- Enabled recipients that take automatic alerts.
SELECT recipient_id, email FROM alert_recipients WHERE enabled AND auto_alerts
