-- Per UTC hour of arrival: documents, valid and rejected bodies, distinct policies of valid bodies.
WITH checked AS (
  SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
         CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN coalesce(json_type(body, '$.policyNumber'), 'ABSENT') <> 'VARCHAR' THEN 'missing_policy_number'
              WHEN coalesce(json_type(body, '$.termEffectiveDate'), 'ABSENT') NOT IN ('BIGINT', 'UBIGINT')
                THEN 'missing_term_effective_date'
         END AS reason,
         body
  FROM policy_feed)
SELECT window_start, count(*) AS documents, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT CASE WHEN reason IS NULL THEN json_extract_string(body, '$.policyNumber') END)
         AS distinct_policies
FROM checked GROUP BY window_start
