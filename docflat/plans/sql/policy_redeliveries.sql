-- Transactions delivered more than once, and whether the deliveries are identical.
SELECT transactionInfoGUID, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       count(DISTINCT row(agencyCode, cancellationReason, companyCode, effectiveDate, expirationDate, fullTermAmount, offSetAmount, onSetAmount, policyInceptionDate, policyNumber, primaryRiskState, termEffectiveDate, termExpirationDate, termType, questionAnswers, accounts, parties)) = 1 AS identical
FROM policy_docs GROUP BY 1 HAVING count(*) > 1
