SELECT child_table, column_name, parent_table,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (target IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (target IS NOT NULL AND NOT found), 0)::BIGINT AS orphan_rows,
       count(target) FILTER (NOT found) AS orphan_keys,
       coalesce(max(n) FILTER (target IS NOT NULL), 0) AS max_rows_per_key
FROM (VALUES
    (1, 'bank_client', 'district_id', 'bank_district'),
    (2, 'bank_account', 'district_id', 'bank_district'),
    (3, 'bank_relationship', 'client_id', 'bank_client'),
    (4, 'bank_card', 'disp_id', 'bank_relationship'),
    (5, 'bank_relationship', 'account_id', 'bank_account'),
    (6, 'bank_loan', 'account_id', 'bank_account'),
    (7, 'bank_order', 'account_id', 'bank_account'),
    (8, 'bank_trans', 'account_id', 'bank_account')
) AS links(link, child_table, column_name, parent_table)
LEFT JOIN (
    SELECT 1, district_id, count(*), district_id IN (SELECT district_id FROM bank_district)
    FROM bank_client GROUP BY district_id
    UNION ALL
    SELECT 2, district_id, count(*), district_id IN (SELECT district_id FROM bank_district)
    FROM bank_account GROUP BY district_id
    UNION ALL
    SELECT 3, client_id, count(*), client_id IN (SELECT client_id FROM bank_client)
    FROM bank_relationship GROUP BY client_id
    UNION ALL
    SELECT 4, disp_id, count(*), disp_id IN (SELECT disp_id FROM bank_relationship)
    FROM bank_card GROUP BY disp_id
    UNION ALL
    SELECT 5, account_id, count(*), account_id IN (SELECT account_id FROM bank_account)
    FROM bank_relationship GROUP BY account_id
    UNION ALL
    SELECT 6, account_id, count(*), account_id IN (SELECT account_id FROM bank_account)
    FROM bank_loan GROUP BY account_id
    UNION ALL
    SELECT 7, account_id, count(*), account_id IN (SELECT account_id FROM bank_account)
    FROM bank_order GROUP BY account_id
    UNION ALL
    SELECT 8, account_id, count(*), account_id IN (SELECT account_id FROM bank_account)
    FROM bank_trans GROUP BY account_id
) AS targets(link, target, n, found) USING (link)
GROUP BY ALL
