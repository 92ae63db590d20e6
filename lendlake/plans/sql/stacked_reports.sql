-- uses: top_district_by_clients, clients_by_gender, client_ages, cards_by_gender, cards_by_age_group, cards_by_region, card_issuance_trend
SELECT 'top_district_by_clients' AS report, district_name AS segment, NULL::BIGINT AS client_id,
       NULL::INTEGER AS year, NULL::VARCHAR AS type, customer_count AS value
FROM top_district_by_clients
UNION ALL SELECT 'clients_by_gender', gender, NULL, NULL, NULL, customer_count FROM clients_by_gender
UNION ALL SELECT 'client_ages', NULL, client_id, birthyear::INTEGER, NULL, age FROM client_ages
UNION ALL SELECT 'cards_by_gender', gender, NULL, NULL, type, card_count FROM cards_by_gender
UNION ALL SELECT 'cards_by_age_group', age_group, NULL, NULL, type, card_count FROM cards_by_age_group
UNION ALL SELECT 'cards_by_region', region, NULL, NULL, type, card_count FROM cards_by_region
UNION ALL
SELECT 'card_issuance_trend', district_name, NULL, year, type, card_count FROM card_issuance_trend
