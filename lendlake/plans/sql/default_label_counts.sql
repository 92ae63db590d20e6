-- uses: labelled_feature_rows
SELECT loan_status, defaulter, count(DISTINCT loan_id) AS loan_count, count(*) AS feature_rows,
       count(*) / sum(count(*)) OVER () AS row_share
FROM labelled_feature_rows
GROUP BY loan_status, defaulter
