SELECT trans_id, account_id,
       if(kind = 'prijem', amount, -amount) AS actual_amount,
       (kind = 'prijem')::INTEGER AS type_credit,
       (kind = 'vydaj')::INTEGER AS type_withdrawal,
       (how = 'vyber kartou')::INTEGER AS operation_cc_withdrawal,
       (how = 'vklad')::INTEGER AS operation_credit_in_cash,
       (how = 'prevod z uctu')::INTEGER AS operation_col_other_bank,
       (how = 'vyber')::INTEGER AS operation_withdrawal_cash,
       (how = 'prevod na ucet')::INTEGER AS operation_remittance_other_bank,
       (operation IS NULL)::INTEGER AS operation_interest_credit
FROM (
    SELECT *, lower(coalesce(type, '')) AS kind, lower(coalesce(operation, '')) AS how
    FROM bank_trans
)
