-- The current-state table: latest transaction of each policy term.
WITH keyed AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date FROM policy_docs
  WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL),
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policyNumber, term_date
                                 ORDER BY received_at DESC, transactionInfoGUID DESC) AS rn
    FROM keyed) WHERE rn = 1)
SELECT policyNumber, term_date AS termEffectiveDate, transactionInfoGUID, received_at, agencyCode, companyCode,
       primaryRiskState, termType, cancellationReason, fullTermAmount, offSetAmount, onSetAmount,
       (DATE '1970-01-01' + CAST(floor(trunc(effectiveDate / 1000) / 86400.0) AS INTEGER)) AS effectiveDate, (DATE '1970-01-01' + CAST(floor(trunc(expirationDate / 1000) / 86400.0) AS INTEGER)) AS expirationDate,
       (DATE '1970-01-01' + CAST(floor(trunc(policyInceptionDate / 1000) / 86400.0) AS INTEGER)) AS policyInceptionDate, (DATE '1970-01-01' + CAST(floor(trunc(termExpirationDate / 1000) / 86400.0) AS INTEGER)) AS termExpirationDate
FROM current_rows
