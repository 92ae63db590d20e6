-- uses: export_verdicts
SELECT fields[1]::BIGINT AS order_id,
       fields[2]::BIGINT AS account_id,
       fields[3] AS bank_to,
       fields[4]::BIGINT AS account_to,
       fields[5]::DOUBLE AS amount,
       fields[6] AS k_symbol
FROM export_verdicts
WHERE file_name = 'order.csv' AND reason IS NULL
