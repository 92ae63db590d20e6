-- uses: export_files, export_verdicts
SELECT f.table_name,
       count(line_id) FILTER (reason IS NULL) AS row_count,
       count(DISTINCT TRY_CAST(fields[1] AS BIGINT)) FILTER (reason IS NULL) AS distinct_keys,
       coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT
           AS null_cells,
       count(reason) AS rejected_lines
FROM export_files f
LEFT JOIN export_verdicts USING (file_name)
GROUP BY f.table_name
