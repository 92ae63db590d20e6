-- uses: model_frame_cells, feature_statistics
SELECT loan_id, row_no, defaulter,
       list(if(low = high, 0.5, (x - low) / (high - low)) ORDER BY feature_index) AS features
FROM model_frame_cells
JOIN feature_statistics USING (feature_index)
GROUP BY ALL
