"""DuckDB reference SQL for the requested parameter grid."""

from hingeline.queries.inputs_sql import CONFIG_COLUMNS, REQUESTED_CONFIGS_CTE

PARAMETER_GRID = f"""
WITH {REQUESTED_CONFIGS_CTE}
SELECT *, concat_ws('_', 'model', {CONFIG_COLUMNS}) AS model_name FROM requested
"""
