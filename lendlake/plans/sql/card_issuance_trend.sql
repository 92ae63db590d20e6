-- uses: card_holders
SELECT district_name, issue_year AS year, type, count(*) AS card_count FROM card_holders GROUP BY ALL
