-- Documents lacking a link key, with the reason.
SELECT transactionInfoGUID, received_at, reason FROM (
  SELECT transactionInfoGUID, received_at,
         CASE WHEN policyNumber IS NULL OR regexp_matches(policyNumber, '^\s*$') THEN 'missing_policy_number'
              WHEN termEffectiveDate IS NULL THEN 'missing_term_effective_date' END AS reason
  FROM policy_docs)
WHERE reason IS NOT NULL
