-- uses: loan_feature_table, labelled_loans
SELECT loan_feature_table.*, defaulter FROM loan_feature_table JOIN labelled_loans USING (loan_id)
