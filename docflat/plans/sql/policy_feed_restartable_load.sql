-- Per inbound batch: documents, valid (loaded) and rejected bodies.
WITH checked AS (
  SELECT batch_name,
         CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN coalesce(json_type(body, '$.policyNumber'), 'ABSENT') <> 'VARCHAR' THEN 'missing_policy_number'
              WHEN coalesce(json_type(body, '$.termEffectiveDate'), 'ABSENT') NOT IN ('BIGINT', 'UBIGINT')
                THEN 'missing_term_effective_date'
         END AS reason
  FROM policy_feed)
SELECT batch_name, count(*) AS documents, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM checked GROUP BY batch_name
