-- One row per top-level underwriting answer.
SELECT policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate,
       q.questionCode, q.sequenceNumber, q.textValue
FROM (SELECT policyNumber, termEffectiveDate, unnest(questionAnswers) AS q FROM policy_docs)
