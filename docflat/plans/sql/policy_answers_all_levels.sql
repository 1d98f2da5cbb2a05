-- Every non-NULL answer at policy, account and party level.
WITH answers AS (
  SELECT policyNumber, termEffectiveDate, 'policy' AS level, CAST(NULL AS VARCHAR) AS owner, q
  FROM (SELECT policyNumber, termEffectiveDate, unnest(questionAnswers) AS q FROM policy_docs)
  WHERE q IS NOT NULL
  UNION ALL
  SELECT policyNumber, termEffectiveDate, 'account', a.accountNumber, q
  FROM (SELECT policyNumber, termEffectiveDate, a, unnest(a.questionAnswers) AS q
        FROM (SELECT policyNumber, termEffectiveDate, unnest(accounts) AS a FROM policy_docs)
        WHERE a IS NOT NULL)
  WHERE q IS NOT NULL
  UNION ALL
  SELECT policyNumber, termEffectiveDate, 'party', CAST(p.sequenceNumber AS VARCHAR), q
  FROM (SELECT policyNumber, termEffectiveDate, p, unnest(p.questionAnswers) AS q
        FROM (SELECT policyNumber, termEffectiveDate, unnest(parties) AS p FROM policy_docs)
        WHERE p IS NOT NULL)
  WHERE q IS NOT NULL)
SELECT policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate, level, owner,
       q.questionCode, q.sequenceNumber, q.textValue
FROM answers
