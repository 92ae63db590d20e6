-- uses: text_feature_values
SELECT column_name, value,
       (30 + row_number() OVER (ORDER BY column_no, value))::INTEGER AS feature_index,
       feature_name, row_count, count(*) OVER (PARTITION BY feature_name) > 1 AS name_collides
FROM (
    SELECT column_no, column_name, value, count(*) AS row_count,
           regexp_replace(column_name || '_' || value, '[ .]', '', 'g') AS feature_name
    FROM text_feature_values
    WHERE value IS NOT NULL
    GROUP BY column_no, column_name, value
)
