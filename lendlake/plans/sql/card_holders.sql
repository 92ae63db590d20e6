-- uses: decoded_clients
SELECT card_id, bank_card.type, client_id, account_id, bank_relationship.type AS disp_type,
       district_name, region, gender, age, age_group,
       1900 + TRY_CAST(regexp_extract(issued, '^[0-9]{2}') AS INTEGER) AS issue_year
FROM bank_card
JOIN bank_relationship USING (disp_id)
JOIN decoded_clients USING (client_id)
JOIN bank_district USING (district_id)
