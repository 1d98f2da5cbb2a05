-- Five agencies with the most distinct policies per state.
WITH per_agency AS (
  SELECT primaryRiskState, agencyCode, count(DISTINCT policyNumber) AS policies
  FROM policy_docs
  WHERE primaryRiskState IS NOT NULL AND agencyCode IS NOT NULL AND policyNumber IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY primaryRiskState ORDER BY policies DESC, agencyCode) AS INTEGER) AS rank
  FROM per_agency)
SELECT primaryRiskState, rank, agencyCode, policies FROM ranked WHERE rank <= 5
