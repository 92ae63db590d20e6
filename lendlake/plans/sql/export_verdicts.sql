-- uses: export_fields
SELECT *,
       CASE
           WHEN coalesce(line, '') = '' THEN 'blank'
           WHEN NOT sound THEN 'quoting'
           WHEN len(fields) <> length(layout) THEN 'field_count'
           WHEN list_bool_or([
               CASE layout[place]
                   WHEN 'i' THEN NOT regexp_full_match(v, '-?[0-9]{1,18}')
                   WHEN 'd' THEN NOT regexp_full_match(v, '-?[0-9]{1,18}(\.[0-9]+)?')
               END FOR v, place IN fields]) THEN 'bad_number'
           WHEN fields[1] IS NULL THEN 'missing_key'
       END AS reason
FROM export_fields
WHERE line_no <> 1
