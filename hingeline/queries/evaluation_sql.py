"""DuckDB reference SQL for the model evaluation queries."""

from hingeline.queries.inputs_sql import SCORES_CTE

SCORE_SAVED_MODELS = f"""
WITH {SCORES_CTE}
SELECT model_id, sample_id, label, margin, prediction FROM tests
"""

MISCLASSIFIED_SAMPLES = f"""
WITH {SCORES_CTE}
SELECT model_id, sample_id, image_path, class_name, margin,
    CASE WHEN label = 0 THEN 'missed' ELSE 'false_alarm' END AS mistake
FROM tests WHERE label <> prediction
"""

CONFUSION_COUNTS = f"""
WITH {SCORES_CTE},
counts AS (
    SELECT model_id,
        count(*) FILTER (label = 0 AND prediction = 0) AS class1_right,
        count(*) FILTER (label = 0 AND prediction = 1) AS class1_missed,
        count(*) FILTER (label = 1 AND prediction = 0) AS false_alarms,
        count(*) FILTER (label = 1 AND prediction = 1) AS other_right,
        avg((label <> prediction)::INT) AS error,
        least(avg(label), 1 - avg(label)) AS baseline_error
    FROM models LEFT JOIN tests USING (model_id)
    GROUP BY model_id
)
SELECT *, class1_right / nullif(class1_right + class1_missed, 0) AS class1_recall,
    class1_right / nullif(class1_right + false_alarms, 0) AS class1_precision
FROM counts
"""

ROC_AUC_PER_MODEL = f"""
WITH {SCORES_CTE},
ranked AS (
    SELECT model_id, label, rank() OVER (PARTITION BY model_id ORDER BY margin)
        + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS mid_rank
    FROM tests
)
SELECT model_id, count(*) FILTER (label = 0) AS n_class1, count(*) FILTER (label = 1) AS n_other,
    (sum(mid_rank * label) - n_other * (n_other + 1) / 2) / nullif(n_class1 * n_other, 0) AS auc
FROM models LEFT JOIN ranked USING (model_id)
GROUP BY model_id
"""

THRESHOLD_TUNING = f"""
WITH {SCORES_CTE},
candidates AS (
    SELECT model_id, margin AS best_threshold,
        (sum(2 * label - 1) OVER (PARTITION BY model_id ORDER BY margin)
            + sum(1 - label) OVER (PARTITION BY model_id))::BIGINT AS train_wrong
    FROM scores WHERE is_training
),
best AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY train_wrong, best_threshold) = 1
)
SELECT model_id, best_threshold, train_wrong, avg((label <> prediction)::INT) AS error_before,
    avg((label <> (margin > best_threshold)::INT)::INT) AS error_after
FROM best LEFT JOIN tests USING (model_id)
GROUP BY model_id, best_threshold, train_wrong
"""

HARDEST_SAMPLES = f"""
WITH {SCORES_CTE},
verdicts AS (
    SELECT class_name, sample_id, count(*) AS n_models,
        count(*) FILTER (label <> prediction) AS n_wrong
    FROM tests GROUP BY ALL
)
SELECT class_name,
    row_number() OVER (PARTITION BY class_name ORDER BY n_wrong DESC, sample_id)::INT AS place,
    sample_id, n_models, n_wrong
FROM verdicts WHERE n_wrong > 0 QUALIFY place <= 20
"""

MODEL_DISAGREEMENT = f"""
WITH {SCORES_CTE},
rivals AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b
    FROM models a JOIN models b USING (class1, class2) WHERE a.model_id < b.model_id
),
shared AS (
    SELECT model_a, model_b, a.label = a.prediction AS a_right, b.label = b.prediction AS b_right
    FROM rivals
    JOIN tests a ON a.model_id = model_a
    JOIN tests b ON b.model_id = model_b AND b.sample_id = a.sample_id
)
SELECT model_a, model_b,
    count(*) FILTER (a_right AND b_right) AS both_right,
    count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
    count(*) FILTER (NOT a_right AND b_right) AS only_b_right,
    count(*) FILTER (NOT a_right AND NOT b_right) AS both_wrong
FROM rivals LEFT JOIN shared USING (model_a, model_b)
GROUP BY ALL
"""
