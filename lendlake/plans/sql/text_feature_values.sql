-- uses: labelled_feature_rows
SELECT loan_id, row_no, loan_date, defaulter,
       unnest(range(8)) AS column_no,
       unnest(['acc_statement_issue_frequency', 'district_name', 'region', 'account_type',
               'order_bank_recipient', 'order_k_symbol', 'disp_type', 'card_type']) AS column_name,
       unnest([acc_statement_issue_frequency, district_name, region, account_type,
               order_bank_recipient, order_k_symbol, disp_type, card_type]) AS value
FROM labelled_feature_rows
