-- Terms of each policy with the gap after the previous term's end.
WITH terms AS (
  SELECT policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_start, max((DATE '1970-01-01' + CAST(floor(trunc(termExpirationDate / 1000) / 86400.0) AS INTEGER))) AS term_end
  FROM policy_docs WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL
  GROUP BY 1, 2)
SELECT policyNumber, term_start, term_end, lag(term_end) OVER w AS prev_term_end,
       CAST(term_start - lag(term_end) OVER w AS INTEGER) AS gap_days
FROM terms WINDOW w AS (PARTITION BY policyNumber ORDER BY term_start)
