SELECT district_name, count(*) AS customer_count
FROM (SELECT DISTINCT district_name, client_id FROM bank_client JOIN bank_district USING (district_id))
GROUP BY ALL
