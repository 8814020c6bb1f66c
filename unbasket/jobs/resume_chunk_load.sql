SELECT target_table, count(row_id) AS n_rows, count(DISTINCT id) AS n_participants, count(DISTINCT chunk_id) AS n_chunks
FROM declared_tables LEFT JOIN loaded_rows USING (target_table)
GROUP BY target_table
