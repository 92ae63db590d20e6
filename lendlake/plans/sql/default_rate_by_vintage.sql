-- uses: labelled_loans
SELECT if(date BETWEEN 0 AND 999999, 1900 + date // 10000, NULL)::INTEGER AS year, duration,
       count(*) AS loan_count,
       count(*) FILTER (status IN ('C', 'D')) AS running_count,
       count(*) FILTER (defaulter = 1) AS default_count,
       coalesce(round(sum(amount::DECIMAL(38, 6)), 2), 0)::DOUBLE AS lent_amount,
       coalesce(round(sum(amount::DECIMAL(38, 6)) FILTER (defaulter = 1), 2), 0)::DOUBLE
           AS defaulted_amount,
       avg(defaulter) AS default_rate
FROM labelled_loans
WHERE defaulter IS NOT NULL
GROUP BY ALL
