SELECT account_id, date AS acc_create_date, meaning AS acc_statement_issue_frequency,
       bank_district.* EXCLUDE (district_id) REPLACE (
           if(unemployment_rate_95 = '?', '0', unemployment_rate_95)::DOUBLE AS unemployment_rate_95,
           if(no_crimes_95 = '?', '0', no_crimes_95)::DOUBLE AS no_crimes_95)
FROM bank_account
LEFT JOIN bank_district USING (district_id)
-- How often statements are sent.
LEFT JOIN (VALUES
    ('poplatek mesicne', 'monthly issuance'),
    ('poplatek tydne', 'weekly issuance'),
    ('poplatek po obratu', 'issuance after transaction')
) AS frequencies(code, meaning) ON lower(frequency) = code
