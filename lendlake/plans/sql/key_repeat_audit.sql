SELECT table_name, key_column,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies), 0) AS max_copies
FROM (VALUES
    ('bank_district', 'district_id'), ('bank_client', 'client_id'), ('bank_account', 'account_id'),
    ('bank_relationship', 'disp_id'), ('bank_card', 'card_id'), ('bank_loan', 'loan_id'),
    ('bank_order', 'order_id'), ('bank_trans', 'trans_id')
) AS audited(table_name, key_column)
LEFT JOIN (
    SELECT 'bank_district' AS table_name, count(*) AS copies FROM bank_district GROUP BY district_id
    UNION ALL SELECT 'bank_client', count(*) FROM bank_client GROUP BY client_id
    UNION ALL SELECT 'bank_account', count(*) FROM bank_account GROUP BY account_id
    UNION ALL SELECT 'bank_relationship', count(*) FROM bank_relationship GROUP BY disp_id
    UNION ALL SELECT 'bank_card', count(*) FROM bank_card GROUP BY card_id
    UNION ALL SELECT 'bank_loan', count(*) FROM bank_loan GROUP BY loan_id
    UNION ALL SELECT 'bank_order', count(*) FROM bank_order GROUP BY order_id
    UNION ALL SELECT 'bank_trans', count(*) FROM bank_trans GROUP BY trans_id
) USING (table_name)
GROUP BY ALL
