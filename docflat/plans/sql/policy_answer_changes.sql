-- Answer groups of every transaction joined with those of the transaction before it.
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionInfoGUID ORDER BY received_at) AS rn FROM policy_docs) WHERE rn = 1),
transactions AS (
  SELECT * REPLACE ((DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate),
         CAST(row_number() OVER (PARTITION BY policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) ORDER BY received_at, transactionInfoGUID) AS INTEGER) AS seq
  FROM firsts WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL),
answers AS (
  SELECT transactionInfoGUID, 'policy' AS level, CAST(NULL AS VARCHAR) AS owner, unnest(questionAnswers) AS q FROM transactions
  UNION ALL
  SELECT transactionInfoGUID, 'account', a.accountNumber, unnest(a.questionAnswers)
  FROM (SELECT transactionInfoGUID, unnest(accounts) AS a FROM transactions) WHERE a IS NOT NULL
  UNION ALL
  SELECT transactionInfoGUID, 'party', CAST(p.sequenceNumber AS VARCHAR), unnest(p.questionAnswers)
  FROM (SELECT transactionInfoGUID, unnest(parties) AS p FROM transactions) WHERE p IS NOT NULL),
lists AS (
  SELECT transactionInfoGUID, level, owner, q.questionCode AS questionCode, list(q.textValue ORDER BY q.textValue NULLS FIRST) AS texts
  FROM answers WHERE q IS NOT NULL GROUP BY ALL)
SELECT n.policyNumber, n.termEffectiveDate, n.transactionInfoGUID, n.seq, b.level, b.owner, b.questionCode,
       a.texts AS old_texts, b.texts AS new_texts
FROM transactions n
JOIN transactions o ON o.policyNumber = n.policyNumber AND o.termEffectiveDate = n.termEffectiveDate AND o.seq = n.seq - 1
JOIN lists b ON b.transactionInfoGUID = n.transactionInfoGUID
JOIN lists a ON a.transactionInfoGUID = o.transactionInfoGUID AND a.level = b.level
  AND a.owner IS NOT DISTINCT FROM b.owner AND a.questionCode IS NOT DISTINCT FROM b.questionCode
WHERE a.texts IS DISTINCT FROM b.texts
