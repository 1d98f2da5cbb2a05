-- The twenty most frequent exact words of the account notes.
WITH notes AS (
  SELECT a.note AS note FROM (SELECT unnest(accounts) AS a FROM policy_docs)
  WHERE a IS NOT NULL AND a.note IS NOT NULL),
words AS (SELECT unnest(string_split(rtrim(note, ' '), ' ')) AS word FROM notes),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
