-- Valid feed bodies after repair of dates, amounts and single accounts that arrive in another form.
WITH objects AS (
  SELECT feed_id, received_at, body FROM policy_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
fixed AS (
  SELECT *,
         CASE WHEN json_type(body, '$.effectiveDate') = 'VARCHAR' AND regexp_full_match(body->>'$.effectiveDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(body->>'$.effectiveDate' AS DATE) END AS fixed_effectiveDate,
         CASE WHEN json_type(body, '$.expirationDate') = 'VARCHAR' AND regexp_full_match(body->>'$.expirationDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(body->>'$.expirationDate' AS DATE) END AS fixed_expirationDate,
         CASE WHEN json_type(body, '$.policyInceptionDate') = 'VARCHAR' AND regexp_full_match(body->>'$.policyInceptionDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(body->>'$.policyInceptionDate' AS DATE) END AS fixed_policyInceptionDate,
         CASE WHEN json_type(body, '$.termEffectiveDate') = 'VARCHAR' AND regexp_full_match(body->>'$.termEffectiveDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(body->>'$.termEffectiveDate' AS DATE) END AS fixed_termEffectiveDate,
         CASE WHEN json_type(body, '$.termExpirationDate') = 'VARCHAR' AND regexp_full_match(body->>'$.termExpirationDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(body->>'$.termExpirationDate' AS DATE) END AS fixed_termExpirationDate,
         CASE WHEN json_type(body, '$.fullTermAmount') = 'VARCHAR'
               AND regexp_full_match(body->>'$.fullTermAmount', '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
              THEN CAST(replace(body->>'$.fullTermAmount', ',', '') AS DOUBLE) END AS fixed_fullTermAmount,
         CASE WHEN json_type(body, '$.offSetAmount') = 'VARCHAR'
               AND regexp_full_match(body->>'$.offSetAmount', '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
              THEN CAST(replace(body->>'$.offSetAmount', ',', '') AS DOUBLE) END AS fixed_offSetAmount,
         CASE WHEN json_type(body, '$.onSetAmount') = 'VARCHAR'
               AND regexp_full_match(body->>'$.onSetAmount', '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
              THEN CAST(replace(body->>'$.onSetAmount', ',', '') AS DOUBLE) END AS fixed_onSetAmount,
         json_type(body, '$.accounts') = 'OBJECT' OR NULL AS fixed_accounts
  FROM objects),
documents AS (
  SELECT feed_id, received_at,
         CASE WHEN json_type(body, '$.agencyCode') = 'VARCHAR' THEN body->>'$.agencyCode' END AS agencyCode,
         CASE WHEN json_type(body, '$.cancellationReason') = 'VARCHAR' THEN body->>'$.cancellationReason' END AS cancellationReason,
         CASE WHEN json_type(body, '$.companyCode') = 'VARCHAR' THEN body->>'$.companyCode' END AS companyCode,
         CASE WHEN json_type(body, '$.effectiveDate') IN ('BIGINT', 'UBIGINT') THEN (DATE '1970-01-01' + CAST(floor(trunc(CAST(body->>'$.effectiveDate' AS BIGINT) / 1000) / 86400.0) AS INTEGER)) ELSE fixed_effectiveDate END AS effectiveDate,
         CASE WHEN json_type(body, '$.expirationDate') IN ('BIGINT', 'UBIGINT') THEN (DATE '1970-01-01' + CAST(floor(trunc(CAST(body->>'$.expirationDate' AS BIGINT) / 1000) / 86400.0) AS INTEGER)) ELSE fixed_expirationDate END AS expirationDate,
         CASE WHEN json_type(body, '$.fullTermAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body->>'$.fullTermAmount' AS DOUBLE) ELSE fixed_fullTermAmount END AS fullTermAmount,
         CASE WHEN json_type(body, '$.offSetAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body->>'$.offSetAmount' AS DOUBLE) ELSE fixed_offSetAmount END AS offSetAmount,
         CASE WHEN json_type(body, '$.onSetAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body->>'$.onSetAmount' AS DOUBLE) ELSE fixed_onSetAmount END AS onSetAmount,
         CASE WHEN json_type(body, '$.policyInceptionDate') IN ('BIGINT', 'UBIGINT') THEN (DATE '1970-01-01' + CAST(floor(trunc(CAST(body->>'$.policyInceptionDate' AS BIGINT) / 1000) / 86400.0) AS INTEGER)) ELSE fixed_policyInceptionDate END AS policyInceptionDate,
         CASE WHEN json_type(body, '$.policyNumber') = 'VARCHAR' THEN body->>'$.policyNumber' END AS policyNumber,
         CASE WHEN json_type(body, '$.primaryRiskState') = 'VARCHAR' THEN body->>'$.primaryRiskState' END AS primaryRiskState,
         CASE WHEN json_type(body, '$.termEffectiveDate') IN ('BIGINT', 'UBIGINT') THEN (DATE '1970-01-01' + CAST(floor(trunc(CAST(body->>'$.termEffectiveDate' AS BIGINT) / 1000) / 86400.0) AS INTEGER)) ELSE fixed_termEffectiveDate END AS termEffectiveDate,
         CASE WHEN json_type(body, '$.termExpirationDate') IN ('BIGINT', 'UBIGINT') THEN (DATE '1970-01-01' + CAST(floor(trunc(CAST(body->>'$.termExpirationDate' AS BIGINT) / 1000) / 86400.0) AS INTEGER)) ELSE fixed_termExpirationDate END AS termExpirationDate,
         CASE WHEN json_type(body, '$.termType') = 'VARCHAR' THEN body->>'$.termType' END AS termType,
         CASE WHEN json_type(body, '$.transactionInfoGUID') = 'VARCHAR' THEN body->>'$.transactionInfoGUID' END AS transactionInfoGUID,
         CASE WHEN fixed_accounts THEN 1 WHEN json_type(body, '$.accounts') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.accounts') AS INTEGER) END AS account_count,
         list_filter([CASE WHEN fixed_accounts IS NOT NULL THEN 'accounts' END, CASE WHEN fixed_effectiveDate IS NOT NULL THEN 'effectiveDate' END, CASE WHEN fixed_expirationDate IS NOT NULL THEN 'expirationDate' END, CASE WHEN fixed_fullTermAmount IS NOT NULL THEN 'fullTermAmount' END, CASE WHEN fixed_offSetAmount IS NOT NULL THEN 'offSetAmount' END, CASE WHEN fixed_onSetAmount IS NOT NULL THEN 'onSetAmount' END, CASE WHEN fixed_policyInceptionDate IS NOT NULL THEN 'policyInceptionDate' END, CASE WHEN fixed_termEffectiveDate IS NOT NULL THEN 'termEffectiveDate' END, CASE WHEN fixed_termExpirationDate IS NOT NULL THEN 'termExpirationDate' END],
                     lambda x: x IS NOT NULL) AS repaired
  FROM fixed)
SELECT * FROM documents WHERE policyNumber IS NOT NULL AND termEffectiveDate IS NOT NULL
