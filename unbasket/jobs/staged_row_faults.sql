SELECT row_id, chunk_id, target_table, fault, CASE WHEN fault = 'bad_value' THEN first_unfit END AS bad_column
FROM checked_rows
WHERE fault IS NOT NULL
