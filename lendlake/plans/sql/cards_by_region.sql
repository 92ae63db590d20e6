-- uses: card_holders
SELECT region, type, count(*) AS card_count FROM card_holders GROUP BY ALL
