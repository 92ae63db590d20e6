-- uses: export_verdicts
SELECT fields[1]::BIGINT AS trans_id,
       fields[2]::BIGINT AS account_id,
       fields[3]::BIGINT AS date,
       fields[4] AS type,
       fields[5] AS operation,
       fields[6]::DOUBLE AS amount,
       fields[7]::DOUBLE AS balance,
       fields[8] AS bank,
       fields[9] AS memo
FROM export_verdicts
WHERE file_name = 'trans.csv' AND reason IS NULL
