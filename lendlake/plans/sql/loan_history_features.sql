-- uses: labelled_loans
SELECT loan_id, account_id, date AS loan_date, amount AS loan_amount, duration AS loan_duration,
       payments AS loan_payments, defaulter, history.* EXCLUDE (loan_id)
FROM labelled_loans
LEFT JOIN (
    SELECT loan_id, count(*) AS num_trans,
           round(sum(if(t.type ILIKE 'prijem', 1, -1) * t.amount::DECIMAL(30, 6)), 2)::DOUBLE
               AS total_actual_amount,
           min(balance) AS min_balance,
           count(*) FILTER (t.type ILIKE 'prijem') AS type_credit,
           count(*) FILTER (t.type ILIKE 'vydaj') AS type_withdrawal,
           count(*) FILTER (operation ILIKE 'vyber kartou') AS operation_cc_withdrawal,
           count(*) FILTER (operation ILIKE 'vklad') AS operation_credit_in_cash,
           count(*) FILTER (operation ILIKE 'prevod z uctu') AS operation_col_other_bank,
           count(*) FILTER (operation ILIKE 'vyber') AS operation_withdrawal_cash,
           count(*) FILTER (operation ILIKE 'prevod na ucet') AS operation_remittance_other_bank,
           count(*) FILTER (operation IS NULL) AS operation_interest_credit,
           if(count(bank) > 0, 'Partner', 'Single') AS account_type
    FROM bank_loan l
    JOIN bank_trans t USING (account_id)
    WHERE t.date >= 0 AND l.date <= 999999
      AND try_strptime(printf('19%06d', t.date), '%Y%m%d')
          < try_strptime(printf('19%06d', l.date), '%Y%m%d')
    GROUP BY loan_id
) history USING (loan_id)
