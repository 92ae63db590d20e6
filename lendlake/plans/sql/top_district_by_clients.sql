-- uses: clients_per_district
FROM clients_per_district
QUALIFY row_number() OVER (ORDER BY customer_count DESC, district_name NULLS LAST) = 1
