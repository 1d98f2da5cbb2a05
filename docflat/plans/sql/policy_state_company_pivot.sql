-- Documents per state with one count column per company.
SELECT primaryRiskState,
       count(*) FILTER (WHERE companyCode = 'C01') AS C01,
       count(*) FILTER (WHERE companyCode = 'C02') AS C02,
       count(*) FILTER (WHERE companyCode = 'C07') AS C07,
       count(*) FILTER (WHERE companyCode = 'C11') AS C11,
       count(*) FILTER (WHERE companyCode = 'C19') AS C19,
       count(*) FILTER (WHERE companyCode = 'C23') AS C23,
       count(*) AS total
FROM policy_docs GROUP BY 1 ORDER BY 1 NULLS FIRST
