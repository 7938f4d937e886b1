-- Recipient addresses unusable as stored, with the first issue.
WITH t AS (
  SELECT recipient_id, email, regexp_replace(email, '^\s+|\s+$', '', 'g') AS tr FROM alert_recipients
), f AS (SELECT lower(tr) AS k, MIN(recipient_id) AS first_id FROM t GROUP BY 1),
c AS (
  SELECT t.recipient_id, t.email,
         CASE WHEN t.tr = '' THEN 'blank'
              WHEN t.tr <> t.email THEN 'padded'
              WHEN NOT regexp_full_match(t.tr, '[^@]+@[^@]+') THEN 'no_at'
              WHEN f.first_id < t.recipient_id THEN 'repeat' END AS issue
  FROM t JOIN f ON f.k = lower(t.tr)
)
SELECT * FROM c WHERE issue IS NOT NULL
