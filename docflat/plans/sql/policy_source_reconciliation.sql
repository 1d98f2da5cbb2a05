-- One count per source and policy number, joined; companies over all sources.
WITH docs AS (SELECT policyNumber AS n, companyCode AS c FROM policy_docs),
feed AS (
  SELECT body->>'$.policyNumber' AS n, CASE WHEN json_type(body, '$.companyCode') = 'VARCHAR' THEN body->>'$.companyCode' END AS c
  FROM policy_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.policyNumber') = 'VARCHAR'
    AND json_type(body, '$.termEffectiveDate') IN ('BIGINT', 'UBIGINT')),
-- The bodies of this table are either whole or cut off before their end.
xml AS (
  SELECT nullif(regexp_extract(body, '<policy[^>]* id="([^"]*)"', 1), '') AS n, regexp_extract(body, '<policy[^>]* company="([^"]*)"', 1) AS c
  FROM policy_xml WHERE regexp_matches(body, '</policy>\s*$')),
every AS (SELECT 'docs' AS s, * FROM docs UNION ALL SELECT 'feed', * FROM feed UNION ALL SELECT 'xml', * FROM xml)
SELECT n AS policyNumber, count(*) FILTER (WHERE s = 'docs') AS docs, count(*) FILTER (WHERE s = 'feed') AS feed,
       count(*) FILTER (WHERE s = 'xml') AS xml,
       coalesce(list(DISTINCT c ORDER BY c) FILTER (WHERE c <> ''), []) AS companies
FROM every WHERE regexp_matches(n, '\S') GROUP BY 1
