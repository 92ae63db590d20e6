SELECT loan_id, bank_account.account_id, trans_id, bank_trans.account_id AS trans_account_id,
       bank_trans.amount, coalesce(balance, 0) AS balance
FROM bank_loan
JOIN bank_account USING (account_id)
JOIN bank_trans
  ON TRY_CAST(bank_trans.amount AS BIGINT) = bank_account.account_id
 AND bank_trans.amount = trunc(bank_trans.amount)
