SELECT table_name, column_name,
       count(*) FILTER (missing) AS null_rows,
       count(*) FILTER (NOT missing AND decoded IS NULL) AS invalid_rows,
       count(decoded) AS valid_rows,
       min(decoded) AS first_date,
       max(decoded) AS last_date
FROM (VALUES
    ('bank_client', 'birth_number'), ('bank_card', 'issued'), ('bank_account', 'date'),
    ('bank_loan', 'date'), ('bank_trans', 'date')
) AS audited(table_name, column_name)
LEFT JOIN (
    SELECT *,
           CASE WHEN packed BETWEEN 0 AND 999999
                THEN try_strptime(printf('19%06d', packed), '%Y%m%d')::DATE END AS decoded
    FROM (
        SELECT 'bank_client', birth_number IS NULL,
               birth_number - if(birth_number % 10000 >= 5100, 5000, 0)
        FROM bank_client
        UNION ALL
        SELECT 'bank_card', issued IS NULL, TRY_CAST(regexp_extract(issued, '^[0-9]{6}') AS BIGINT)
        FROM bank_card
        UNION ALL SELECT 'bank_account', date IS NULL, date FROM bank_account
        UNION ALL SELECT 'bank_loan', date IS NULL, date FROM bank_loan
        UNION ALL SELECT 'bank_trans', date IS NULL, date FROM bank_trans
    ) AS stored(table_name, missing, packed)
) USING (table_name)
GROUP BY ALL
