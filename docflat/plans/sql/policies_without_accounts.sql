-- Terms whose current transaction has a missing or empty account list.
WITH keyed AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date FROM policy_docs
  WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL),
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policyNumber, term_date
                                 ORDER BY received_at DESC, transactionInfoGUID DESC) AS rn
    FROM keyed) WHERE rn = 1)
SELECT policyNumber, term_date AS termEffectiveDate, transactionInfoGUID,
       CASE WHEN accounts IS NULL THEN 'null' ELSE 'empty' END AS accounts_state
FROM current_rows WHERE accounts IS NULL OR len(accounts) = 0
