-- Transactions of each term numbered in arrival order, with premium change.
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionInfoGUID ORDER BY received_at) AS rn
    FROM policy_docs) WHERE rn = 1),
terms AS (
  SELECT policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate, transactionInfoGUID, received_at,
         fullTermAmount
  FROM firsts WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL)
SELECT policyNumber, termEffectiveDate, transactionInfoGUID, received_at,
       CAST(row_number() OVER w AS INTEGER) AS seq, fullTermAmount,
       fullTermAmount - lag(fullTermAmount) OVER w AS premium_change
FROM terms
WINDOW w AS (PARTITION BY policyNumber, termEffectiveDate ORDER BY received_at, transactionInfoGUID)
