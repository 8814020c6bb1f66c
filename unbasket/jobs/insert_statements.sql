WITH lists AS (
    SELECT row_id,
           string_agg(target_column, ', ' ORDER BY place) AS names,
           string_agg(CASE WHEN text IS NULL THEN 'null'
                           WHEN amount IS NOT NULL THEN bare
                           WHEN moment IS NOT NULL THEN '''' || replace(bare, 'T', ' ') || ''''
                           ELSE '''' || replace(text, '''', '''''') || '''' END, ', ' ORDER BY place) AS literals
    FROM staged_cells
    GROUP BY row_id
)
SELECT row_id, chunk_id,
       'INSERT INTO ' || target_table || ' (eid, instance_id, array_index, ' || names || ') VALUES ('
           || concat_ws(', ', id, instance_id, array_index, literals) || ');' AS statement
FROM checked_rows JOIN lists USING (row_id)
WHERE fault IS NULL AND id NOT IN (SELECT id FROM withdrawn)
