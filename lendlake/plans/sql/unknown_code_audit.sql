SELECT *, count(*) AS row_count
FROM (
    SELECT 'bank_account', 'frequency', frequency FROM bank_account
    WHERE lower(coalesce(frequency, ''))
          NOT IN ('poplatek mesicne', 'poplatek tydne', 'poplatek po obratu')
    UNION ALL
    SELECT 'bank_order', 'k_symbol', k_symbol FROM bank_order
    WHERE lower(coalesce(k_symbol, '')) NOT IN ('pojistne', 'sipo', 'leasing', 'uver')
    UNION ALL
    SELECT 'bank_trans', 'type', type FROM bank_trans
    WHERE lower(coalesce(type, '')) NOT IN ('prijem', 'vydaj', 'vyber')
    UNION ALL
    SELECT 'bank_trans', 'operation', operation FROM bank_trans
    WHERE lower(operation)
          NOT IN ('vyber kartou', 'vklad', 'prevod z uctu', 'vyber', 'prevod na ucet')
    UNION ALL
    SELECT 'bank_loan', 'status', status FROM bank_loan
    WHERE coalesce(status, '') NOT IN ('A', 'B', 'C', 'D')
) AS codes(table_name, column_name, value)
GROUP BY ALL
