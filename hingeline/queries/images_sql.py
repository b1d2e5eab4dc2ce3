"""DuckDB reference SQL for the image queries."""

from hingeline.queries.inputs_sql import LINES_CTE

IMAGE_PATH_LABELS = """
WITH names AS (
    SELECT image_path, string_split(image_path, '/')[-1] AS base,
        regexp_replace(base, '[0-9]', '', 'g') AS letters,
        string_split(string_split(base, '.')[1], '_')[-1] AS digits
    FROM image_files
)
SELECT image_path, trim(left(letters, greatest(length(letters) - 5, 0)), '_') AS class_name,
    CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN TRY_CAST(digits AS INT) END
        AS sample_index
FROM names
"""

EXTRACTION_BACKLOG = f"""
WITH {LINES_CTE},
newest AS (
    SELECT * FROM checked_lines
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC, file_id DESC) = 1
),
photos AS (
    SELECT image_path,
        CASE
            WHEN file_id IS NULL THEN 'missing'
            WHEN written_at < modified_at THEN 'stale'
            WHEN newest.reason IS NOT NULL THEN 'broken'
        END AS reason,
        file_id
    FROM image_files LEFT JOIN newest ON file_path = image_path || '.json'
)
SELECT * FROM photos WHERE reason IS NOT NULL
"""
