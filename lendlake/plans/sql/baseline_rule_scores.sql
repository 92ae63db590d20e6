-- uses: labelled_feature_rows
SELECT *,
       (cm_00 + cm_11) / nullif(cm_00 + cm_01 + cm_10 + cm_11, 0) AS accuracy,
       cm_00 / nullif(cm_00 + cm_10, 0) AS precision,
       cm_00 / nullif(cm_00 + cm_01, 0) AS recall
FROM (
    SELECT rule,
           count(*) FILTER (defaulter = 0 AND NOT flagged) AS cm_00,
           count(*) FILTER (defaulter = 0 AND flagged) AS cm_01,
           count(*) FILTER (defaulter = 1 AND NOT flagged) AS cm_10,
           count(*) FILTER (defaulter = 1 AND flagged) AS cm_11
    FROM (
        SELECT rule, defaulter,
               rule = 'always_default' OR (rule = 'ever_overdrawn' AND coalesce(min_balance, 0) < 0)
                   AS flagged
        FROM (VALUES ('never_default'), ('always_default'), ('ever_overdrawn')) AS rules(rule)
        LEFT JOIN labelled_feature_rows ON true
    )
    GROUP BY rule
)
