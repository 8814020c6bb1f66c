-- Definitions shared by the plain SQL versions of the jobs (DuckDB).
WITH withdrawn AS (
    SELECT TRY_CAST(regexp_extract(line_text, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT) AS id,
           make_timestamp(epoch_us(min(listed_at))) AS first_listed_at
    FROM withdrawal_lines
    GROUP BY id
    HAVING id IS NOT NULL
),
declared AS (
    SELECT *,
           row_number() OVER (PARTITION BY target_table ORDER BY column_no) AS place,
           CASE sql_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'NUMERIC' THEN 'double'
                         WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'string' END AS data_type,
           TRY_CAST(regexp_extract(sql_type, '^VARCHAR\(([0-9]+)\)$', 1) AS BIGINT) AS max_length
    FROM staged_columns
),
declared_tables AS (
    SELECT target_table, count(*) AS width FROM staged_columns GROUP BY target_table
),
table_columns AS (
    SELECT target_table, unnest([1, 2, 3]) AS ordinal, unnest(['eid', 'instance_id', 'array_index']) AS column_name,
           unnest(['bigint', 'int', 'int']) AS data_type
    FROM declared_tables
    UNION ALL
    SELECT target_table, CAST(place + 3 AS INTEGER), target_column, data_type FROM declared
),
staged AS (
    SELECT * REPLACE (make_timestamp(epoch_us(staged_at)) AS staged_at),
           TRY_CAST(regexp_extract(eid, '^[+-]?[0-9]+$') AS BIGINT) AS id,
           id IS NOT NULL AND instance_id IS NOT NULL AND array_index IS NOT NULL AS has_key,
           coalesce(len(cell_values) = width, false) AS has_width,
           coalesce(len([text FOR text IN cell_values IF text <> '']), 0) AS n_filled
    FROM staged_rows LEFT JOIN declared_tables USING (target_table)
),
staged_cells AS (
    SELECT row_id, declared.*, nullif(raw, '') AS text,
           regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare,
           CASE data_type
               WHEN 'int' THEN TRY_CAST(regexp_extract(bare, '^[+-]?[0-9]+$') AS INTEGER)
               WHEN 'bigint' THEN TRY_CAST(regexp_extract(bare, '^[+-]?[0-9]+$') AS BIGINT)
               WHEN 'double' THEN TRY_CAST(regexp_extract(bare, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           END AS parsed,
           CASE WHEN isfinite(parsed) THEN parsed END AS amount,
           CASE WHEN bare NOT LIKE '0000%' THEN TRY_CAST(CASE data_type
               WHEN 'date' THEN regexp_extract(bare, '^\d{4}-\d\d-\d\d$')
               WHEN 'timestamp' THEN regexp_extract(bare, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
           END AS TIMESTAMP) END AS moment,
           text IS NOT NULL AND data_type <> 'string' AND amount IS NULL AND moment IS NULL AS wrong_type,
           coalesce(length(text) > max_length, false) AS too_long
    FROM (SELECT row_id, target_table, unnest(cell_values) AS raw, generate_subscripts(cell_values, 1) AS place
          FROM staged WHERE has_width)
    JOIN declared USING (target_table, place)
),
current_rows AS (
    SELECT * FROM staged
    WHERE has_key AND has_width AND id NOT IN (SELECT id FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY target_table, id, instance_id, array_index
                               ORDER BY staged_at DESC, row_id DESC) = 1
),
checked_rows AS (
    SELECT *,
           CASE WHEN width IS NULL THEN 'unknown_table'
                WHEN NOT has_key THEN 'bad_key'
                WHEN NOT has_width THEN 'ragged'
                WHEN first_unfit IS NOT NULL THEN 'bad_value'
                WHEN target_table = 'participant' AND row_id > min(row_id) OVER (PARTITION BY target_table, id)
                THEN 'repeated_participant'
                WHEN NOT bool_or(target_table = 'participant') OVER (PARTITION BY chunk_id, id) THEN 'orphan'
           END AS fault
    FROM staged
    LEFT JOIN (SELECT row_id, arg_min(target_column, place) AS first_unfit
               FROM staged_cells WHERE wrong_type OR too_long GROUP BY row_id) USING (row_id)
),
loaded_rows AS (
    SELECT * FROM checked_rows QUALIFY count(fault) OVER (PARTITION BY chunk_id) = 0
)
