-- uses: account_trans_rollup
SELECT region, account_type, count(*) AS account_count,
       count(*) FILTER (account_id IN (SELECT account_id FROM bank_loan)) AS borrowing_accounts,
       count(*) FILTER (min_balance < 0) AS overdrawn_accounts,
       coalesce(sum(num_trans), 0)::BIGINT AS num_trans,
       sum(total_actual_amount::DECIMAL(38, 2))::DOUBLE AS total_actual_amount
FROM bank_account
LEFT JOIN bank_district USING (district_id)
LEFT JOIN account_trans_rollup USING (account_id)
GROUP BY region, account_type
