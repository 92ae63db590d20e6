-- uses: decoded_clients
SELECT gender, count(*) AS customer_count FROM decoded_clients GROUP BY ALL
