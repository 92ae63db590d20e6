-- uses: labelled_feature_rows, amount_matched_trans
SELECT rows_per_loan, count(*) AS loan_count, count(*) FILTER (defaulter = 1) AS default_count,
       count(*) FILTER (loan_id IN (SELECT loan_id FROM amount_matched_trans)) AS matched_loans,
       rows_per_loan * count(*) / (SELECT count(*) FROM labelled_feature_rows) AS row_share
FROM (SELECT loan_id, defaulter, count(*) AS rows_per_loan FROM labelled_feature_rows GROUP BY ALL)
GROUP BY rows_per_loan
