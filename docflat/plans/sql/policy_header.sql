-- The Policy table: fifteen header fields with UTC dates.
SELECT agencyCode,
       cancellationReason,
       companyCode,
       (DATE '1970-01-01' + CAST(floor(trunc(effectiveDate / 1000) / 86400.0) AS INTEGER)) AS effectiveDate,
       (DATE '1970-01-01' + CAST(floor(trunc(expirationDate / 1000) / 86400.0) AS INTEGER)) AS expirationDate,
       fullTermAmount,
       offSetAmount,
       onSetAmount,
       (DATE '1970-01-01' + CAST(floor(trunc(policyInceptionDate / 1000) / 86400.0) AS INTEGER)) AS policyInceptionDate,
       policyNumber,
       primaryRiskState,
       (DATE '1970-01-01' + CAST(floor(trunc(termEffectiveDate / 1000) / 86400.0) AS INTEGER)) AS termEffectiveDate,
       (DATE '1970-01-01' + CAST(floor(trunc(termExpirationDate / 1000) / 86400.0) AS INTEGER)) AS termExpirationDate,
       termType,
       transactionInfoGUID
FROM policy_docs
