-- uses: export_verdicts
SELECT line_id, file_name, line, reason FROM export_verdicts WHERE reason IS NOT NULL
