-- States of every policy term, looked up moment by moment, then merged while no tracked field changes.
WITH keyed AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date FROM policy_docs
  WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL),
states AS (
  SELECT policyNumber, term_date, received_at, arg_max(struct_pack(agencyCode := agencyCode, companyCode := companyCode, primaryRiskState := primaryRiskState, termType := termType, cancellationReason := cancellationReason, fullTermAmount := fullTermAmount, offSetAmount := offSetAmount, onSetAmount := onSetAmount), transactionInfoGUID) AS s
  FROM keyed GROUP BY 1, 2, 3),
flagged AS (
  SELECT *, lag(s) OVER w IS NOT DISTINCT FROM s AND lag(received_at) OVER w IS NOT NULL AS unchanged
  FROM states WINDOW w AS (PARTITION BY policyNumber, term_date ORDER BY received_at))
SELECT policyNumber, term_date AS termEffectiveDate, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY policyNumber, term_date ORDER BY received_at) AS valid_to,
       s.agencyCode, s.companyCode, s.primaryRiskState, s.termType, s.cancellationReason, s.fullTermAmount, s.offSetAmount, s.onSetAmount
FROM flagged WHERE NOT unchanged
