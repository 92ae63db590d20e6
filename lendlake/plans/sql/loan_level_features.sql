-- uses: labelled_loans, account_trans_rollup
SELECT loan_id, loan.account_id, amount AS loan_amount, duration AS loan_duration,
       payments AS loan_payments, defaulter, district_name, region,
       num_trans, total_actual_amount, min_balance, account_type,
       (SELECT count(DISTINCT order_id) FROM bank_order o WHERE o.account_id = account.account_id)
           AS order_count,
       (SELECT coalesce(round(sum(o.amount::DECIMAL(38, 6)), 2), 0)::DOUBLE
        FROM (SELECT DISTINCT * FROM bank_order) o
        WHERE o.account_id = account.account_id) AS order_total,
       (SELECT count(*) FROM bank_relationship r WHERE r.account_id = account.account_id)
           AS user_count,
       (SELECT count(DISTINCT card_id)
        FROM bank_relationship r JOIN bank_card USING (disp_id)
        WHERE r.account_id = account.account_id) AS card_count
FROM labelled_loans loan
LEFT JOIN bank_account account ON account.account_id = loan.account_id
LEFT JOIN bank_district USING (district_id)
LEFT JOIN account_trans_rollup summary ON summary.account_id = account.account_id
