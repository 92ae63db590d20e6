-- uses: decoded_clients
SELECT client_id, birthyear, age FROM decoded_clients
