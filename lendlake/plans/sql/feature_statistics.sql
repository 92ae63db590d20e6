-- uses: model_frame_cells
SELECT feature_index, min(x) AS low, max(x) AS high, stddev_samp(x) AS deviation
FROM model_frame_cells
GROUP BY ALL
