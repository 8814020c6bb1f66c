SELECT target_table AS table_name, ordinal, column_name, data_type, coalesce(n_rows, 0) AS n_rows
FROM table_columns
LEFT JOIN (SELECT target_table, count(*) AS n_rows FROM current_rows GROUP BY target_table) USING (target_table)
