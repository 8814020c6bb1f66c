SELECT target_table, declared.column_no, declared.target_column,
       count(row_id) AS n_rows,
       count(text) FILTER (NOT wrong_type AND NOT too_long) AS n_filled,
       CASE WHEN declared.data_type IN ('int', 'bigint', 'double') THEN coalesce(sum(abs(amount)), 0) END AS total
FROM declared LEFT JOIN (FROM staged_cells SEMI JOIN current_rows USING (row_id)) USING (target_table, place)
GROUP BY 1, 2, 3, declared.data_type
