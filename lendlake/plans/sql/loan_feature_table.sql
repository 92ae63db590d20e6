-- uses: account_district_features, account_trans_rollup, decoded_orders, amount_matched_trans
SELECT loan.loan_id,
       row_number() OVER (
           PARTITION BY loan.loan_id ORDER BY order_id, disp_id, card_id, trans_id) AS row_no,
       profile.account_id, acc_create_date, acc_statement_issue_frequency,
       loan.* EXCLUDE (loan_id, account_id),
       profile.* EXCLUDE (account_id, acc_create_date, acc_statement_issue_frequency),
       summary.* EXCLUDE (account_id),
       coalesce(hit.amount, 0) AS amount, coalesce(hit.balance, 0) AS balance,
       bank_to AS order_bank_recipient, account_to AS order_acc_recipient,
       standing.amount AS order_amount, coalesce(purpose, 'others') AS order_k_symbol,
       disp_type, birth_number AS client_birthdate,
       if(has_card, 'card issued', 'no card issued') AS card_type
FROM bank_loan
    AS loan(loan_id, account_id, loan_date, loan_amount, loan_duration, loan_payments, loan_status)
LEFT JOIN account_district_features profile ON profile.account_id = loan.account_id
LEFT JOIN account_trans_rollup summary ON summary.account_id = profile.account_id
LEFT JOIN decoded_orders standing ON standing.account_id = profile.account_id
LEFT JOIN (
    SELECT account_id, disp_id, card_id, birth_number, bank_relationship.type AS disp_type,
           bank_card.type IS NOT NULL AS has_card
    FROM bank_relationship
    LEFT JOIN bank_client USING (client_id)
    LEFT JOIN bank_card USING (disp_id)
) users ON users.account_id = profile.account_id
LEFT JOIN amount_matched_trans hit ON hit.loan_id = loan.loan_id
