-- uses: decoded_orders
SELECT coalesce(purpose, 'others') AS order_k_symbol, bank_to AS order_bank_recipient,
       count(*) AS order_count, count(DISTINCT account_id) AS account_count,
       round(sum(amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_amount
FROM decoded_orders
GROUP BY ALL
