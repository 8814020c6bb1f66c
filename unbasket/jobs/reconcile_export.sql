WITH sides AS (
    SELECT target_table, id, instance_id, array_index, row_id, 'loaded' AS side FROM loaded_rows
    UNION ALL
    SELECT target_table, id, instance_id, array_index, row_id, 'exported' FROM current_rows
),
typed_cells AS (
    SELECT row_id, place, target_column, amount, moment,
           CASE WHEN data_type = 'string' AND NOT too_long THEN text END AS words,
           CASE WHEN data_type = 'bigint' AND NOT wrong_type THEN TRY_CAST(bare AS BIGINT) END AS whole
    FROM staged_cells
),
differences AS (
    SELECT target_table, id, instance_id, array_index, arg_min(a.target_column, a.place) AS first_column
    FROM loaded_rows JOIN current_rows USING (target_table, id, instance_id, array_index)
    JOIN typed_cells a ON a.row_id = loaded_rows.row_id
    JOIN typed_cells b ON b.row_id = current_rows.row_id AND b.place = a.place
    WHERE a.amount IS DISTINCT FROM b.amount OR a.moment IS DISTINCT FROM b.moment
       OR a.words IS DISTINCT FROM b.words OR a.whole IS DISTINCT FROM b.whole
    GROUP BY ALL
),
counts AS (
    SELECT target_table, id, instance_id, array_index,
           count(*) FILTER (side = 'loaded') AS n_loaded, count(*) FILTER (side = 'exported') AS n_exported
    FROM sides GROUP BY ALL
)
SELECT target_table, id AS eid, instance_id, array_index,
       CASE WHEN n_loaded = 0 THEN 'only_exported' WHEN n_exported = 0 THEN 'only_loaded'
            WHEN first_column IS NOT NULL THEN 'differs' ELSE 'repeated' END AS finding,
       n_loaded, n_exported, first_column
FROM counts LEFT JOIN differences USING (target_table, id, instance_id, array_index)
WHERE n_loaded <> n_exported OR first_column IS NOT NULL
