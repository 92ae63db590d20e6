SELECT client_id, district_id,
       if(digits[3:4] > '50', 'WOMEN', 'MAN') AS gender,
       '19' || digits[1:2] AS birthyear,
       2024 - birthyear::INTEGER AS age,
       coalesce(
           (SELECT arg_min(label, upto)
            FROM (VALUES (50, 'Age 30-50'), (70, 'Age 50-70'), (90, 'Age 70-90')) bands(upto, label)
            WHERE 124 - digits[1:2]::INTEGER < upto),
           'Age 90 and above') AS age_group
FROM (
    SELECT *, if(birth_number BETWEEN 0 AND 999999, printf('%06d', birth_number), NULL) AS digits
    FROM bank_client
)
