-- uses: model_frame_cells
SELECT loan_id, row_no, defaulter, list(x ORDER BY feature_index) AS features
FROM model_frame_cells
GROUP BY ALL
