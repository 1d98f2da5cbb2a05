-- For every valid body, all earlier documents of its policy are ranked anew.
WITH bodies AS (
  SELECT feed_id, received_at, body->>'$.policyNumber' AS policyNumber, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM policy_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.policyNumber') = 'VARCHAR'
    AND json_type(body, '$.termEffectiveDate') IN ('BIGINT', 'UBIGINT')),
known AS (
  SELECT b.feed_id, b.day, (DATE '1970-01-01' + CAST(floor(trunc(d.termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date, (DATE '1970-01-01' + CAST(floor(trunc(d.termExpirationDate / 1000) / 86400.0) AS INTEGER)) AS ends,
         d.transactionInfoGUID, d.agencyCode, d.fullTermAmount, d.cancellationReason,
         row_number() OVER (PARTITION BY b.feed_id, (DATE '1970-01-01' + CAST(floor(trunc(d.termEffectiveDate / 1000) / 86400.0) AS INTEGER))
                            ORDER BY d.received_at DESC, d.transactionInfoGUID DESC) AS age
  FROM bodies b JOIN policy_docs d ON d.policyNumber = b.policyNumber AND d.received_at <= b.received_at
  WHERE d.termEffectiveDate IS NOT NULL),
running AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY term_date DESC) AS place
  FROM known WHERE age = 1 AND term_date <= day AND day < ends)
SELECT b.feed_id, b.received_at, b.policyNumber, r.term_date AS termEffectiveDate, r.ends AS termExpirationDate,
       r.transactionInfoGUID, r.agencyCode, r.fullTermAmount, r.cancellationReason
FROM bodies b LEFT JOIN running r ON r.feed_id = b.feed_id AND r.place = 1
