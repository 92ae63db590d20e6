-- uses: numeric_feature_values, text_feature_values, category_vocabulary
FROM (
    SELECT loan_id, row_no, defaulter, feature_index, coalesce(value, 0) AS x
    FROM numeric_feature_values
    UNION ALL
    SELECT loan_id, row_no, defaulter, feature_index, if(held.value = known.value, 1, 0)
    FROM text_feature_values held
    JOIN category_vocabulary known USING (column_name)
)
WHERE defaulter IS NOT NULL
