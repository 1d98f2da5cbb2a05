-- Row counts of the four flat policy tables.
WITH qa AS (SELECT unnest(questionAnswers) AS q FROM policy_docs),
acc AS (SELECT policyNumber, termEffectiveDate AS termEffectiveDate, unnest(accounts) AS a FROM policy_docs),
ans AS (SELECT policyNumber, termEffectiveDate, a, unnest(a.questionAnswers) AS q
        FROM acc WHERE a IS NOT NULL AND len(a.questionAnswers) > 0),
acc_rows AS (
  SELECT count(*) AS n FROM ans
  UNION ALL
  SELECT count(*) FROM acc WHERE a IS NULL OR a.questionAnswers IS NULL)
SELECT 'Policy' AS table_name, (SELECT count(*) FROM policy_docs) AS row_count
UNION ALL SELECT 'PolicyQuestionAnswers', (SELECT count(*) FROM qa)
UNION ALL SELECT 'PolicyAccounts', (SELECT CAST(sum(n) AS BIGINT) FROM acc_rows)
UNION ALL SELECT 'PolicyPartyRoles', (SELECT CAST(sum(n) AS BIGINT) FROM acc_rows)
