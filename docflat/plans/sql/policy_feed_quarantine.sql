-- Rejected feed bodies with the first reason each fails.
SELECT feed_id, batch_name, reason FROM (
  SELECT feed_id, batch_name,
         CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN coalesce(json_type(body, '$.policyNumber'), 'ABSENT') <> 'VARCHAR' THEN 'missing_policy_number'
              WHEN coalesce(json_type(body, '$.termEffectiveDate'), 'ABSENT') NOT IN ('BIGINT', 'UBIGINT')
                THEN 'missing_term_effective_date'
         END AS reason
  FROM policy_feed)
WHERE reason IS NOT NULL
