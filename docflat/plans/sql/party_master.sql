-- Latest filled value of every field of a person, each ranked by itself.
WITH parties AS (
  SELECT policyNumber, received_at, transactionInfoGUID, unnest(range(len(parties))) AS place, unnest(parties) AS p FROM policy_docs),
named AS (
  SELECT policyNumber, received_at, transactionInfoGUID, place, p.* FROM parties WHERE p.encryptedSSN <> '')
SELECT encryptedSSN,
       first(firstName ORDER BY received_at DESC, transactionInfoGUID DESC, place DESC) FILTER (WHERE regexp_matches(firstName, '[^\s]')) AS firstName,
       first(middleName ORDER BY received_at DESC, transactionInfoGUID DESC, place DESC) FILTER (WHERE regexp_matches(middleName, '[^\s]')) AS middleName,
       first(lastName ORDER BY received_at DESC, transactionInfoGUID DESC, place DESC) FILTER (WHERE regexp_matches(lastName, '[^\s]')) AS lastName,
       first(nameSuffix ORDER BY received_at DESC, transactionInfoGUID DESC, place DESC) FILTER (WHERE regexp_matches(nameSuffix, '[^\s]')) AS nameSuffix,
       first(contact ORDER BY received_at DESC, transactionInfoGUID DESC, place DESC) FILTER (WHERE regexp_matches(contact, '[^\s]')) AS contact,
       first(homePhone ORDER BY received_at DESC, transactionInfoGUID DESC, place DESC) FILTER (WHERE regexp_matches(homePhone, '[^\s]')) AS homePhone,
       count(DISTINCT policyNumber) AS policies
FROM named GROUP BY 1
