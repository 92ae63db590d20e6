-- uses: numeric_feature_values
SELECT feature_name, defaulter, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM numeric_feature_values
GROUP BY ALL
