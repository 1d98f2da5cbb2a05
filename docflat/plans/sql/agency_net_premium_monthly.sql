-- Transactions, net written and gross premium per agency and month.
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionInfoGUID ORDER BY received_at) AS rn
    FROM policy_docs) WHERE rn = 1)
SELECT agencyCode, CAST(date_trunc('month', (DATE '1970-01-01' + CAST(floor(trunc(effectiveDate / 1000) / 86400.0) AS INTEGER))) AS DATE) AS month_start,
       count(*) AS transactions,
       sum(coalesce(onSetAmount, 0) + coalesce(offSetAmount, 0)) AS written,
       sum(fullTermAmount) AS gross
FROM firsts GROUP BY 1, 2
