-- PolicyAccounts from the current transaction of each term.
WITH keyed AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS term_date FROM policy_docs
  WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL),
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policyNumber, term_date
                                 ORDER BY received_at DESC, transactionInfoGUID DESC) AS rn
    FROM keyed) WHERE rn = 1),
acc AS (SELECT policyNumber, term_date AS termEffectiveDate, unnest(accounts) AS a FROM current_rows),
ans AS (SELECT policyNumber, termEffectiveDate, a, unnest(a.questionAnswers) AS q
        FROM acc WHERE a IS NOT NULL AND len(a.questionAnswers) > 0)
SELECT policyNumber, termEffectiveDate, a.accountNumber, a.accountType, CAST(NULL AS VARCHAR) AS note,
       q.questionCode, q.sequenceNumber, q.textValue
FROM ans
UNION ALL
SELECT policyNumber, termEffectiveDate, a.accountNumber, a.accountType, a.note,
       CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
FROM acc WHERE a IS NULL OR a.questionAnswers IS NULL
