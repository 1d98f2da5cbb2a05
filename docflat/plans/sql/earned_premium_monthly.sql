-- Premium earned per company and month, added up day by day.
WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date,
           row_number() OVER (PARTITION BY policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER))
                              ORDER BY received_at DESC, transactionInfoGUID DESC) AS rn
    FROM policy_docs WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL) WHERE rn = 1),
terms AS (
  SELECT policyNumber, companyCode, fullTermAmount, term_date, (DATE '1970-01-01' + CAST(floor(trunc(termExpirationDate / 1000) / 86400.0) AS INTEGER)) AS ends,
         CASE WHEN cancellationReason IS NULL THEN (DATE '1970-01-01' + CAST(floor(trunc(termExpirationDate / 1000) / 86400.0) AS INTEGER)) ELSE (DATE '1970-01-01' + CAST(floor(trunc(effectiveDate / 1000) / 86400.0) AS INTEGER)) END AS stops
  FROM current_rows WHERE fullTermAmount IS NOT NULL),
days AS (
  SELECT *, CAST(unnest(generate_series(CAST(term_date AS TIMESTAMP), CAST(ends AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM terms WHERE term_date < ends)
SELECT companyCode, CAST(date_trunc('month', day) AS DATE) AS month_start,
       count(DISTINCT (policyNumber, term_date)) AS terms, sum(fullTermAmount / (ends - term_date)) AS earned
FROM days WHERE day < stops GROUP BY 1, 2
