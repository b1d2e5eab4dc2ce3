"""DuckDB reference SQL for the feature queries."""

from hingeline.queries.inputs_sql import (
    CONFIG_COLUMNS,
    LINES_CTE,
    REQUESTED_CONFIGS_CTE,
    SAMPLES_CTE,
)

FEATURE_INGEST = f"""
WITH {LINES_CTE}
SELECT file_id, file_path, class_name, sample_index, features FROM lines
"""

FEATURE_REJECTS = f"""
WITH {LINES_CTE}
SELECT file_id, file_path, reason, n_fields FROM checked_lines WHERE reason IS NOT NULL
"""

FEATURE_EXPORT_LINES = rf"""
WITH {SAMPLES_CTE}
SELECT class_name, sample_index, features FROM samples
WHERE NOT regexp_matches(class_name, '[,\n\r]')
"""

FEATURE_STORE_UPSERT = rf"""
WITH {SAMPLES_CTE}, {LINES_CTE},
candidates AS (
    SELECT image_path, class_name, sample_index, extracted_at, list_sum(features) AS feature_sum,
        false AS delivered, sample_id AS arrival
    FROM samples
    UNION ALL
    SELECT regexp_replace(file_path, '\.json$', ''), class_name, sample_index, written_at,
        list_sum(features), true, file_id
    FROM lines
)
SELECT image_path,
    CASE
        WHEN bool_and(delivered) OVER (PARTITION BY image_path) THEN 'inserted'
        WHEN delivered THEN 'updated'
        ELSE 'kept'
    END AS action,
    class_name, sample_index, extracted_at, feature_sum
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY image_path ORDER BY extracted_at DESC NULLS LAST, delivered DESC, arrival DESC
) = 1
"""

CLASS_INVENTORY = f"""
WITH {SAMPLES_CTE}
SELECT v.class_name, count(*) AS n_rows, count(s.sample_id) AS n_samples,
    count(DISTINCT s.image_path) AS n_images, count(DISTINCT s.sample_index) AS n_indices,
    min(s.sample_index) AS min_index, max(s.sample_index) AS max_index,
    count(*) FILTER (s.sample_index <= 100) AS n_train,
    count(*) FILTER (s.sample_index > 100) AS n_test
FROM feature_vectors v LEFT JOIN samples s ON s.sample_id = v.sample_id
WHERE v.class_name IS NOT NULL
GROUP BY v.class_name
"""

SPLIT_SIZES = f"""
WITH {SAMPLES_CTE}, {REQUESTED_CONFIGS_CTE}
SELECT {CONFIG_COLUMNS},
    count(*) FILTER (sample_index <= nb_training_data AND class_name = class1) AS train_class1,
    count(*) FILTER (sample_index <= nb_training_data AND class_name <> class1) AS train_other,
    count(*) FILTER (sample_index > nb_training_data AND class_name = class1) AS test_class1,
    count(*) FILTER (sample_index > nb_training_data AND class_name <> class1) AS test_other
FROM requested LEFT JOIN samples ON class2 = 'All' OR class_name IN (class1, class2)
GROUP BY ALL
"""

LABELLED_SPLIT = f"""
WITH {SAMPLES_CTE}
SELECT sample_id, CASE WHEN sample_index <= 100 THEN 'train' ELSE 'test' END AS split_name,
    (class_name = 'fen_spaniel')::DOUBLE AS label, features
FROM samples WHERE class_name IN ('moss_terrier', 'fen_spaniel')
"""
