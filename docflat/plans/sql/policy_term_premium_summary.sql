-- Terms, premium and cancellations per state and term type over current terms.
WITH keyed AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date FROM policy_docs
  WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL),
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policyNumber, term_date
                                 ORDER BY received_at DESC, transactionInfoGUID DESC) AS rn
    FROM keyed) WHERE rn = 1)
SELECT primaryRiskState, termType, count(*) AS terms, sum(fullTermAmount) AS total_premium,
       avg(fullTermAmount) AS avg_premium, count(cancellationReason) AS cancelled
FROM current_rows GROUP BY 1, 2
