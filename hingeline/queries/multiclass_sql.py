"""DuckDB reference SQL for multiclass prediction with the saved one-vs-all models."""

from hingeline.queries.inputs_sql import CLASS_SCORE, MODELS_CTE, SAMPLES_CTE

CLASS_RANKS_CTE = f"""{SAMPLES_CTE}, {MODELS_CTE},
class_ranks AS (
    SELECT sample_id, class_name, sample_index, class1 AS predicted_class, {CLASS_SCORE} AS score,
        row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, class1)::INT AS place
    FROM vectors, class_models
)"""

MULTICLASS_CONFUSION = f"""
WITH {CLASS_RANKS_CTE}
SELECT class_name, predicted_class, count(*) AS n_samples,
    count(*) / sum(count(*)) OVER (PARTITION BY class_name) AS class_share
FROM class_ranks WHERE place = 1 AND class_name IS NOT NULL AND sample_index > 100
GROUP BY class_name, predicted_class
"""

TOP_CLASSES_PER_VECTOR = f"""
WITH {CLASS_RANKS_CTE}
SELECT sample_id, place, predicted_class, score FROM class_ranks WHERE place <= 3
"""
