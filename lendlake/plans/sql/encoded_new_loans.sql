-- uses: numeric_feature_values, text_feature_values
SELECT loan_id, row_no, numbers || indicators AS features, unseen_values
FROM (
    SELECT loan_id, row_no, list(coalesce(value, 0) ORDER BY feature_index) AS numbers
    FROM numeric_feature_values
    GROUP BY ALL
)
JOIN (
    SELECT loan_id, row_no,
           flatten(list(block ORDER BY column_no)) AS indicators,
           count(value) FILTER (NOT coalesce(list_contains(known, value), false))::INTEGER
               AS unseen_values
    FROM (
        SELECT *, [if(one = value, 1, 0)::DOUBLE FOR one IN coalesce(known, [])] AS block
        FROM text_feature_values
        LEFT JOIN (
            SELECT column_no, list(DISTINCT value ORDER BY value) AS known
            FROM text_feature_values
            WHERE loan_date < 980101 AND value IS NOT NULL
            GROUP BY ALL
        ) USING (column_no)
        WHERE loan_date >= 980101 OR loan_date IS NULL
    )
    GROUP BY loan_id, row_no
) USING (loan_id, row_no)
