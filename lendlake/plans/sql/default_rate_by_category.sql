-- uses: text_feature_values, labelled_loans
SELECT *, default_count / loan_count AS default_rate,
       default_rate / (SELECT nullif(avg(defaulter), 0) FROM labelled_loans) AS lift
FROM (
    SELECT column_name, value, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count,
           count(DISTINCT loan_id) FILTER (defaulter = 1) AS default_count
    FROM text_feature_values
    WHERE defaulter IS NOT NULL
    GROUP BY ALL
)
