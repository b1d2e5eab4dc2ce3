"""DuckDB reference SQL for queries on result files, the run history and run phase events."""

from hingeline.queries.inputs_sql import (
    CONFIG_COLUMNS,
    IS_COMPLETE,
    LATEST_FIRST,
    RECORDS_CTE,
    SAMPLES_CTE,
)

HISTORY_CTE = f"""
history AS (SELECT * FROM run_history WHERE {IS_COMPLETE}),
current_errors AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY {CONFIG_COLUMNS} ORDER BY {LATEST_FIRST}) = 1
),
runs AS (SELECT DISTINCT * EXCLUDE (source_file, pos, run_ts) FROM history)"""

RESULTS_REPORT = f"""
WITH {RECORDS_CTE}
SELECT class1, class2, training_duration, nb_training_data, prediction_duration, error,
    iteration_model
FROM records WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY {CONFIG_COLUMNS}, error ORDER BY {LATEST_FIRST}) = 1
"""

RUN_HISTORY_INGEST = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (train_duration, predict_duration) FROM records
"""

RESULT_FILE_AUDIT = f"""
WITH {RECORDS_CTE}
SELECT file_path, shape, count(pos)::INT AS n_records,
    count(pos) FILTER (NOT ({IS_COMPLETE}))::INT AS n_incomplete,
    count(coalesce(train_duration, predict_duration))::INT AS n_short_keys,
    shaped_files.run_ts IS NOT NULL AS has_stamp
FROM shaped_files LEFT JOIN records ON source_file = file_path
GROUP BY ALL
"""

RUN_HISTORY_UPSERT = f"""
WITH {RECORDS_CTE},
candidates AS (
    SELECT *, false AS is_new FROM run_history
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM records
)
SELECT {CONFIG_COLUMNS}, error,
    CASE
        WHEN bool_and(is_new) OVER (PARTITION BY {CONFIG_COLUMNS}, error) THEN 'inserted'
        WHEN is_new THEN 'updated'
        ELSE 'kept'
    END AS action,
    source_file, pos, run_ts, total_duration, training_duration, prediction_duration
FROM candidates WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY {CONFIG_COLUMNS}, error ORDER BY {LATEST_FIRST}, is_new) = 1
"""

RUN_DEDUP_FINGERPRINTS = f"""
WITH {HISTORY_CTE}
SELECT {CONFIG_COLUMNS}, error,
    md5(concat_ws(';', class1, class2, nb_training_data, error + 0.0, iteration_model))
        AS fingerprint,
    count(DISTINCT (source_file, pos)) OVER (PARTITION BY {CONFIG_COLUMNS}, error) AS n_records,
    training_duration, prediction_duration
FROM history
QUALIFY row_number() OVER (PARTITION BY {CONFIG_COLUMNS}, error ORDER BY {LATEST_FIRST}) = 1
"""

RUN_RECORD_ASSEMBLY = """
WITH marks AS (SELECT DISTINCT * FROM run_marks)
SELECT s.run_id,
    CASE WHEN s.run_kind = 'single' THEN concat_ws('_', s.class1, s.class2)
        ELSE concat_ws('_', 'result', s.class1, s.class2, s.nb_training_data, s.iteration_model)
    END || strftime(s.marked_at, '_%Y%m%d%H%M%S.json') AS file_name,
    s.class1, s.class2, s.nb_training_data, s.iteration_model,
    e.n_wrong / nullif(e.n_test, 0) AS error,
    date_diff('microsecond', s.marked_at, e.marked_at) / 1e6 AS total_duration,
    date_diff('microsecond', s.marked_at, t.marked_at) / 1e6 AS training_duration,
    date_diff('microsecond', t.marked_at, e.marked_at) / 1e6 AS prediction_duration
FROM marks s
JOIN marks t ON t.run_id = s.run_id AND t.phase = 'trained'
JOIN marks e ON e.run_id = s.run_id AND e.phase = 'end'
WHERE s.phase = 'start' AND s.class1 IS NOT NULL AND s.class2 IS NOT NULL
    AND s.nb_training_data IS NOT NULL AND s.iteration_model IS NOT NULL
"""

LEARNING_CURVE_TABLE = f"""
WITH {HISTORY_CTE}
SELECT class1, class2, nb_training_data, count(*)::INT AS n_limits,
    max(error) FILTER (iteration_model = 10) AS error_10,
    max(error) FILTER (iteration_model = 20) AS error_20,
    max(error) FILTER (iteration_model = 25) AS error_25,
    max(error) FILTER (iteration_model = 30) AS error_30,
    max(error) FILTER (iteration_model = 50) AS error_50,
    max(error) FILTER (iteration_model = 100) AS error_100
FROM current_errors GROUP BY ALL
"""

BEST_CONFIG_PER_PAIR = f"""
WITH {HISTORY_CTE}
SELECT {CONFIG_COLUMNS}, error, count(*) OVER pair AS n_configs, max(error) OVER pair AS worst_error
FROM current_errors
WINDOW pair AS (PARTITION BY class1, class2)
QUALIFY row_number() OVER (pair ORDER BY error, iteration_model, nb_training_data) = 1
"""

RECORDED_ERROR_BASELINES = f"""
WITH {HISTORY_CTE}, {SAMPLES_CTE}
SELECT {CONFIG_COLUMNS}, error, count(sample_id) AS n_test,
    least(count(*) FILTER (class_name = class1), count(*) FILTER (class_name <> class1))
        / nullif(n_test, 0) AS baseline_error,
    error < baseline_error AS beats_baseline
FROM current_errors LEFT JOIN samples
    ON sample_index > nb_training_data AND (class2 = 'All' OR class_name IN (class1, class2))
GROUP BY {CONFIG_COLUMNS}, error
"""

RUN_REPEATABILITY = f"""
WITH {HISTORY_CTE}
SELECT {CONFIG_COLUMNS}, count(*) AS n_runs, count(DISTINCT error) AS n_errors, min(error) AS min_error,
    max(error) AS max_error, n_errors = 1 AS agrees
FROM runs GROUP BY {CONFIG_COLUMNS} HAVING n_runs > 1
"""

RUN_COST_SUMMARY = f"""
WITH {HISTORY_CTE}
SELECT class1, class2, iteration_model, count(*) AS n_runs,
    count(*) FILTER (training_duration < 26) AS n_reused,
    avg(training_duration) FILTER (training_duration >= 26) AS mean_training,
    avg(prediction_duration) AS mean_prediction, sum(total_duration) AS total_seconds
FROM runs
WHERE isfinite(total_duration) AND isfinite(training_duration) AND isfinite(prediction_duration)
GROUP BY ALL
"""

TRAINING_TIME_FIT = f"""
WITH {HISTORY_CTE}
SELECT class1, class2, count(*) AS n_runs,
    regr_slope(training_duration, iteration_model) AS seconds_per_iteration,
    regr_intercept(training_duration, iteration_model) AS fixed_seconds
FROM runs WHERE isfinite(training_duration) AND training_duration >= 26
GROUP BY ALL HAVING count(DISTINCT iteration_model) > 1
"""
