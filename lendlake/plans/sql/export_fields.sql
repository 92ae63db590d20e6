-- uses: export_files
-- Every line of the eight files with its unquoted fields. In a layout, i is a bigint, d a double
-- and s a string.
SELECT l.*, f.table_name, f.layout,
       regexp_full_match(l.line || f.sep, '((' || f.field || ')' || f.sep || ')+') AS sound,
       [CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN v END
        FOR v IN [CASE WHEN starts_with(r, '"') THEN replace(r[2:-2], '""', '"') ELSE r END
                  FOR r IN regexp_extract_all(l.line || f.sep, '(' || f.field || ')' || f.sep, 1)]
       ] AS fields
FROM bank_export_lines l
JOIN export_files f USING (file_name)
