-- The five epoch-millisecond dates of every document as calendar dates in America/New_York.
SELECT transactionInfoGUID, received_at,
       CAST(timezone('America/New_York', to_timestamp(trunc(effectiveDate / 1000))) AS DATE) AS effectiveDate,
       CAST(timezone('America/New_York', to_timestamp(trunc(expirationDate / 1000))) AS DATE) AS expirationDate,
       CAST(timezone('America/New_York', to_timestamp(trunc(policyInceptionDate / 1000))) AS DATE) AS policyInceptionDate,
       CAST(timezone('America/New_York', to_timestamp(trunc(termEffectiveDate / 1000))) AS DATE) AS termEffectiveDate,
       CAST(timezone('America/New_York', to_timestamp(trunc(termExpirationDate / 1000))) AS DATE) AS termExpirationDate
FROM policy_docs
