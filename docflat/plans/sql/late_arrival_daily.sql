-- Per UTC arrival day: documents and those received over 30 days after their effective date.
WITH days AS (
  SELECT (DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400.0) AS INTEGER)) AS received_date, (DATE '1970-01-01' + CAST(floor(trunc(effectiveDate / 1000) / 86400.0) AS INTEGER)) AS eff_date FROM policy_docs)
SELECT received_date, count(*) AS documents,
       count(*) FILTER (WHERE received_date - eff_date > 30) AS late
FROM days GROUP BY 1
