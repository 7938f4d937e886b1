-- Enabled recipients.
SELECT recipient_id, email FROM alert_recipients WHERE enabled
