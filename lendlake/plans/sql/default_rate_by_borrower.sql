-- uses: labelled_loans, decoded_clients
SELECT gender, age_group, card_type, count(*) AS loan_count,
       sum(defaulter)::BIGINT AS default_count, avg(defaulter) AS default_rate
FROM (
    SELECT DISTINCT loan_id, defaulter, gender, age_group,
           if(disp_id IN (SELECT disp_id FROM bank_card WHERE type IS NOT NULL),
              'card issued', 'no card issued') AS card_type
    FROM labelled_loans
    JOIN bank_relationship USING (account_id)
    JOIN decoded_clients USING (client_id)
    WHERE defaulter IS NOT NULL AND lower(type) = 'owner'
)
GROUP BY ALL
