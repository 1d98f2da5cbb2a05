-- Current transaction of each term as known on 2023-01-01 00:00 UTC.
WITH keyed AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date FROM policy_docs
  WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL
    AND epoch(received_at) <= epoch(TIMESTAMPTZ '2023-01-01 00:00:00+00')),
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policyNumber, term_date
                                 ORDER BY received_at DESC, transactionInfoGUID DESC) AS rn
    FROM keyed) WHERE rn = 1)
SELECT policyNumber, term_date AS termEffectiveDate, transactionInfoGUID, received_at, fullTermAmount,
       cancellationReason
FROM current_rows
