-- uses: export_verdicts
SELECT fields[1]::BIGINT AS district_id,
       fields[2] AS district_name,
       fields[3] AS region,
       fields[4]::BIGINT AS no_inhabitants,
       fields[5]::BIGINT AS no_municipalities_1,
       fields[6]::BIGINT AS no_municipalities_2,
       fields[7]::BIGINT AS no_municipalities_3,
       fields[8]::BIGINT AS no_municipalities_4,
       fields[9]::BIGINT AS no_cities,
       fields[10]::DOUBLE AS ratio_urban_inhabitants,
       fields[11]::BIGINT AS avg_salary,
       fields[12] AS unemployment_rate_95,
       fields[13]::DOUBLE AS unemployment_rate_96,
       fields[14]::BIGINT AS entrepreneurs_per_1000_inhabitants,
       fields[15] AS no_crimes_95,
       fields[16]::BIGINT AS no_crimes_96
FROM export_verdicts
WHERE file_name = 'district.csv' AND reason IS NULL
