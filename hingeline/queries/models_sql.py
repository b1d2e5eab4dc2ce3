"""DuckDB reference SQL for the model store queries."""

from hingeline.queries.inputs_sql import (
    CONFIG_COLUMNS,
    MODELS_CTE,
    REQUESTED_CONFIGS_CTE,
)

MODEL_IMPORT = f"""
WITH described AS (
    SELECT *, CASE WHEN json_valid(meta_json) THEN meta_json::JSON END AS meta FROM saved_models
),
checked AS (
    SELECT *, CASE
        WHEN (len(weights) > 0 AND len(list_filter(weights, lambda x: isfinite(x))) = len(weights)
            AND isfinite(intercept) AND isfinite(threshold)) IS NOT TRUE THEN 'bad_numbers'
        WHEN (json_type(meta, 'numFeatures') IN ('BIGINT', 'UBIGINT')
            AND (meta -> 'numClasses')::VARCHAR IN ('2', '2.0')) IS NOT TRUE THEN 'bad_metadata'
        WHEN (meta ->> 'numFeatures') <> len(weights)::VARCHAR THEN 'width_mismatch'
    END AS fault
    FROM described
),
judged AS (
    SELECT *, coalesce(fault,
        CASE WHEN model_id = min(model_id) OVER (PARTITION BY {CONFIG_COLUMNS}, fault)
            THEN 'imported' ELSE 'duplicate' END) AS status
    FROM checked
)
SELECT model_id, concat_ws('_', 'model', {CONFIG_COLUMNS}) AS model_name, status,
    len(weights)::INT AS n_weights,
    CASE WHEN status = 'imported' THEN sqrt(list_sum(list_transform(weights, lambda x: x * x)))
    END AS weight_norm
FROM judged
"""

MODEL_LOOKUP = f"""
WITH {REQUESTED_CONFIGS_CTE}, {MODELS_CTE},
wanted AS (
    SELECT *, ({CONFIG_COLUMNS}) AS config, concat_ws('_', {CONFIG_COLUMNS}) AS name FROM requested
),
bearers AS (SELECT ({CONFIG_COLUMNS}) AS config, concat_ws('_', {CONFIG_COLUMNS}) AS name FROM saved_models),
found AS (SELECT {CONFIG_COLUMNS}, min(model_id) AS model_id FROM models GROUP BY ALL)
SELECT {CONFIG_COLUMNS}, model_id, model_id IS NULL OR forced AS needs_training,
    EXISTS (FROM bearers b WHERE b.name = wanted.name AND b.config <> wanted.config) AS name_clash
FROM wanted LEFT JOIN found USING ({CONFIG_COLUMNS})
"""
