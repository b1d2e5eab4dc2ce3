"""Shared input definitions for the DuckDB reference SQL.

The `*_sql` modules define expected query results independently of the Spark implementation, using
views named after the tables. This module holds their shared CTEs and SQL fragments.
"""

CONFIG_COLUMNS = "class1, class2, nb_training_data, iteration_model"
LATEST_FIRST = "run_ts DESC NULLS LAST, source_file DESC, pos DESC"

SAMPLES_CTE = """
vectors AS MATERIALIZED (
    SELECT * REPLACE (features::DOUBLE[] AS features) FROM feature_vectors
    WHERE len(features) = 256 AND len(list_filter(features, lambda x: isfinite(x))) = 256
),
samples AS (SELECT * FROM vectors WHERE class_name IS NOT NULL AND sample_index IS NOT NULL)"""

LINES_CTE = r"""
split_lines AS (
    SELECT *, CASE WHEN body <> '' THEN string_split(body, ', ') ELSE [] END AS fields
    FROM feature_files
),
typed_lines AS (
    SELECT file_id, file_path, written_at, len(fields)::INT AS n_fields, fields[1] AS class_name,
        CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
            THEN TRY_CAST(fields[2] AS INT) END AS sample_index,
        list_transform(fields[3:], lambda text:
            CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(text AS DOUBLE) END) AS features
    FROM split_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN n_fields = 0 THEN 'empty'
        WHEN sample_index IS NULL THEN 'bad_index'
        WHEN n_fields <> 258 THEN 'wrong_width'
        WHEN len(list_filter(features, lambda x: isfinite(x))) <> 256 THEN 'bad_value'
    END AS reason
    FROM typed_lines
),
lines AS MATERIALIZED (SELECT * FROM checked_lines WHERE reason IS NULL)"""

REQUESTED_CONFIGS_CTE = f"""
request_points AS (
    SELECT *, unnest(coalesce(iteration_limits, [100])) AS iteration_model
    FROM (
        SELECT * REPLACE (coalesce(class2, 'All') AS class2),
            unnest(coalesce(index_thresholds, [100])) AS nb_training_data
        FROM experiment_requests
    )
),
requested AS (
    SELECT {CONFIG_COLUMNS}, count(DISTINCT request_id) AS n_requests,
        coalesce(bool_or(force_training), false) AS forced
    FROM request_points
    WHERE class1 IS NOT NULL AND nb_training_data IS NOT NULL AND iteration_model IS NOT NULL
    GROUP BY ALL
)"""

MODELS_CTE = """
models AS MATERIALIZED (
    SELECT * FROM saved_models
    WHERE len(weights) = 256 AND len(list_filter(weights, lambda x: isfinite(x))) = 256
        AND isfinite(intercept) AND isfinite(threshold)
),
class_models AS (
    SELECT * FROM models WHERE class2 = 'All' AND nb_training_data = 100 AND iteration_model = 100
    QUALIFY model_id = min(model_id) OVER (PARTITION BY class1)
)"""

SCORES_CTE = f"""{SAMPLES_CTE}, {MODELS_CTE},
scores AS (
    SELECT model_id, threshold, sample_id, image_path, class_name, extracted_at,
        sample_index <= nb_training_data AS is_training,
        (class_name <> class1)::DOUBLE AS label,
        list_dot_product(weights, features) + intercept AS margin,
        (margin > threshold)::DOUBLE AS prediction
    FROM models JOIN samples ON class2 = 'All' OR class_name IN (class1, class2)
),
tests AS (SELECT * FROM scores WHERE NOT is_training)"""

CLASS_SCORE = "threshold - (list_dot_product(weights, features) + intercept)"

IS_COMPLETE = """class1 IS NOT NULL AND class2 IS NOT NULL AND nb_training_data IS NOT NULL
    AND iteration_model IS NOT NULL AND coalesce(isfinite(error), false)"""


def _json_int(key: str) -> str:
    is_integer = f"json_type(record, '{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(record ->> '{key}' AS INT) END"


def _json_number(key: str) -> str:
    is_number = f"json_type(record, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST(record ->> '{key}' AS DOUBLE) END"


RECORDS_CTE = rf"""
json_files AS (
    SELECT file_path, CASE WHEN json_valid(body) THEN body::JSON END AS document,
        try_strptime(regexp_extract(file_path, '_([0-9]{{14}})\.json$', 1), '%Y%m%d%H%M%S')
            AS run_ts
    FROM result_files
),
shaped_files AS (
    SELECT file_path, run_ts,
        CASE
            WHEN json_type(document) = 'OBJECT' THEN 'object'
            WHEN json_type(document) = 'ARRAY'
                AND len(list_filter(json_type(document, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                THEN 'array'
            ELSE 'unreadable'
        END AS shape,
        CASE shape WHEN 'object' THEN [document] WHEN 'array' THEN json_extract(document, '$[*]')
        END AS objects
    FROM json_files
),
raw_records AS (
    SELECT file_path, run_ts, unnest(objects) AS record,
        (generate_subscripts(objects, 1) - 1)::INT AS pos
    FROM shaped_files
),
records AS (
    SELECT file_path AS source_file, pos, run_ts,
        record ->> 'class1' AS class1,
        record ->> 'class2' AS class2,
        {_json_int("nb_training_data")} AS nb_training_data,
        {_json_int("iteration_model")} AS iteration_model,
        {_json_number("error")} AS error,
        {_json_number("total_duration")} AS total_duration,
        {_json_number("train_duration")} AS train_duration,
        {_json_number("predict_duration")} AS predict_duration,
        coalesce({_json_number("training_duration")}, train_duration) AS training_duration,
        coalesce({_json_number("prediction_duration")}, predict_duration) AS prediction_duration
    FROM raw_records
)"""
