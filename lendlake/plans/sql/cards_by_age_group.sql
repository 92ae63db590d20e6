-- uses: card_holders
SELECT age_group, type, count(*) AS card_count FROM card_holders GROUP BY ALL
