-- Accounts and their answers under the two-level rule.
WITH acc AS (SELECT policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate, unnest(accounts) AS a FROM policy_docs),
ans AS (SELECT policyNumber, termEffectiveDate, a, unnest(a.questionAnswers) AS q
        FROM acc WHERE a IS NOT NULL AND len(a.questionAnswers) > 0)
SELECT policyNumber, termEffectiveDate, a.accountNumber, a.accountType, CAST(NULL AS VARCHAR) AS note,
       q.questionCode, q.sequenceNumber, q.textValue
FROM ans
UNION ALL
SELECT policyNumber, termEffectiveDate, a.accountNumber, a.accountType, a.note,
       CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
FROM acc WHERE a IS NULL OR a.questionAnswers IS NULL
