-- uses: labelled_loans
SELECT district_id, district_name, region, avg_salary, unemployment_rate_96,
       count(defaulter) AS loan_count,
       count(*) FILTER (defaulter = 1) AS default_count,
       avg(defaulter) AS default_rate,
       coalesce(round(sum(amount::DECIMAL(38, 6)) FILTER (defaulter = 1), 2), 0)::DOUBLE
           AS defaulted_amount
FROM bank_district
LEFT JOIN bank_account USING (district_id)
LEFT JOIN labelled_loans USING (account_id)
GROUP BY ALL
