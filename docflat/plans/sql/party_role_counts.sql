-- Party entries, distinct persons and policies per role and relation.
WITH parties AS (SELECT policyNumber, unnest(parties) AS p FROM policy_docs)
SELECT p.partyRoleType AS partyRoleType, p.relationToInsured AS relationToInsured, count(*) AS parties,
       count(DISTINCT p.encryptedSSN) AS persons, count(DISTINCT policyNumber) AS policies
FROM parties WHERE p IS NOT NULL GROUP BY 1, 2
