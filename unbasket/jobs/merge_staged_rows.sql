SELECT target_table, id AS eid, instance_id, array_index, row_id, CAST(n_filled AS INTEGER) AS n_filled
FROM current_rows
