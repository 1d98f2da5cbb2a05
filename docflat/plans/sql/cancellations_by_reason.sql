-- Cancelling transactions and cancelled policies per company and reason.
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionInfoGUID ORDER BY received_at) AS rn
    FROM policy_docs) WHERE rn = 1)
SELECT companyCode, cancellationReason, count(*) AS cancellations, count(DISTINCT policyNumber) AS policies
FROM firsts WHERE cancellationReason IS NOT NULL GROUP BY 1, 2
