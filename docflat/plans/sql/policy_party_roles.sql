-- Parties and their answers under the two-level rule.
WITH par AS (SELECT policyNumber, (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate, unnest(parties) AS p FROM policy_docs),
ans AS (SELECT policyNumber, termEffectiveDate, p, unnest(p.questionAnswers) AS q
        FROM par WHERE p IS NOT NULL AND len(p.questionAnswers) > 0)
SELECT policyNumber, termEffectiveDate, CAST(NULL AS VARCHAR) AS partyType, CAST(NULL AS VARCHAR) AS contact,
       CAST(NULL AS VARCHAR) AS homePhone, p.firstName, CAST(NULL AS VARCHAR) AS middleName, p.lastName,
       CAST(NULL AS VARCHAR) AS nameSuffix, q.sequenceNumber, CAST(NULL AS VARCHAR) AS encryptedSSN,
       p.partyRoleType, CAST(NULL AS VARCHAR) AS relationToInsured, q.questionCode, q.textValue
FROM ans
UNION ALL
SELECT policyNumber, termEffectiveDate, p.partyType, p.contact, p.homePhone, p.firstName, p.middleName,
       p.lastName, p.nameSuffix, p.sequenceNumber, p.encryptedSSN, p.partyRoleType, p.relationToInsured,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM par WHERE p IS NULL OR p.questionAnswers IS NULL
