-- uses: card_holders
SELECT gender, type, count(*) AS card_count FROM card_holders GROUP BY ALL
