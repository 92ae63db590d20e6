-- uses: labelled_feature_rows
SELECT loan_id, row_no, defaulter,
       unnest(range(31)) AS feature_index,
       unnest(struct_keys(numbers)) AS feature_name,
       unnest(vector) AS value
FROM (
    SELECT loan_id, row_no, defaulter,
           struct_pack(*COLUMNS(* EXCLUDE (loan_id, row_no, defaulter))) AS numbers,
           list_value(*COLUMNS(* EXCLUDE (loan_id, row_no, defaulter))) AS vector
    FROM (
        SELECT * EXCLUDE (
            account_id, acc_create_date, loan_date, client_birthdate, loan_status,
            acc_statement_issue_frequency, district_name, region, account_type,
            order_bank_recipient, order_k_symbol, disp_type, card_type)
        FROM labelled_feature_rows
    )
)
