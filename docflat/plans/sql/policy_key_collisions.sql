-- Link keys shared by several distinct transactions.
SELECT policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate, count(*) AS row_count,
       count(DISTINCT transactionInfoGUID) AS transactions
FROM policy_docs WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT transactionInfoGUID) > 1
