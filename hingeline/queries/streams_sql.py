"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from hingeline.queries.inputs_sql import (
    CLASS_SCORE,
    CONFIG_COLUMNS,
    IS_COMPLETE,
    LATEST_FIRST,
    LINES_CTE,
    MODELS_CTE,
    RECORDS_CTE,
    SCORES_CTE,
)

STREAM_FEATURE_UPSERT = f"""
WITH {LINES_CTE}
SELECT file_path, file_id, written_at, class_name, sample_index, list_sum(features) AS feature_sum
FROM lines
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC, file_id DESC) = 1
"""

STREAM_CLASSIFY_FEATURES = f"""
WITH {LINES_CTE}, {MODELS_CTE}
SELECT file_id, class_name, class1 AS predicted_class, {CLASS_SCORE} AS score,
    score >= 0 AS accepted
FROM lines, class_models
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY score DESC, class1) = 1
"""

STREAM_DAILY_ERROR = f"""
WITH {SCORES_CTE}
SELECT model_id, extracted_at::DATE AS extracted_on, count(*) AS n_test,
    count(*) FILTER (label <> prediction) AS n_wrong, n_wrong / n_test AS error
FROM tests WHERE extracted_at IS NOT NULL GROUP BY model_id, extracted_on
"""

STREAM_RESULTS_REPORT = f"""
WITH {RECORDS_CTE}
SELECT {CONFIG_COLUMNS}, error, training_duration, prediction_duration, source_file,
    count(*) OVER (PARTITION BY {CONFIG_COLUMNS}, error) AS n_records
FROM records WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY {CONFIG_COLUMNS}, error ORDER BY {LATEST_FIRST}) = 1
"""

STREAM_RUN_STATUS = """
SELECT run_id,
    CASE list_sort(list(DISTINCT phase))
        WHEN ['end', 'start', 'trained'] THEN 'finished'
        WHEN ['start'] THEN 'in_training'
        WHEN ['start', 'trained'] THEN 'in_prediction'
        ELSE 'marks_lost'
    END AS status,
    count(DISTINCT phase)::INT AS n_marks,
    max(marked_at) AS last_mark_at,
    date_diff('microsecond', max(marked_at) FILTER (phase = 'start'),
        max(marked_at) FILTER (phase = 'end')) / 1e6 AS total_duration
FROM run_marks WHERE phase IN ('start', 'trained', 'end') GROUP BY run_id
"""
