-- uses: export_fields
SELECT *,
       CASE
           WHEN text_count > 0 OR integer_count + decimal_count = 0 THEN 'string'
           WHEN decimal_count > 0 THEN 'double'
           ELSE 'bigint'
       END AS inferred_type
FROM (
    SELECT file_name, position::INTEGER AS position,
           count(*) FILTER (v IS NULL) AS null_count,
           count(*) FILTER (regexp_full_match(v, '-?[0-9]{1,18}')) AS integer_count,
           count(*) FILTER (regexp_full_match(v, '-?[0-9]{1,18}\.[0-9]+')) AS decimal_count,
           count(*) FILTER (NOT regexp_full_match(v, '-?[0-9]{1,18}(\.[0-9]+)?')) AS text_count
    FROM (
        SELECT file_name, unnest(fields) AS v, generate_subscripts(fields, 1) AS position
        FROM export_fields
        ANTI JOIN (FROM bank_export_lines WHERE line_no = 1) USING (file_name, line)
        WHERE sound AND len(fields) = length(layout)
    )
    GROUP BY ALL
)
