SELECT target_table, row_number() OVER (PARTITION BY target_table ORDER BY id, instance_id, array_index) AS ref_id,
       id AS eid, instance_id, array_index, row_id
FROM current_rows
