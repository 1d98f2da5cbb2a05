-- One aggregation per level.
WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date,
           row_number() OVER (PARTITION BY policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER))
                              ORDER BY received_at DESC, transactionInfoGUID DESC) AS rn
    FROM policy_docs WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL) WHERE rn = 1),
terms AS (
  SELECT companyCode, nullif(upper(regexp_replace(primaryRiskState, '^\s+|\s+$', '', 'g')), '') AS state, agencyCode, fullTermAmount
  FROM current_rows)
SELECT 'agency' AS level, companyCode, state, agencyCode, count(*) AS terms, sum(fullTermAmount) AS total_premium
FROM terms GROUP BY companyCode, state, agencyCode
UNION ALL
SELECT 'state', companyCode, state, NULL, count(*), sum(fullTermAmount) FROM terms GROUP BY companyCode, state
UNION ALL
SELECT 'company', companyCode, NULL, NULL, count(*), sum(fullTermAmount) FROM terms GROUP BY companyCode
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), sum(fullTermAmount) FROM terms
