SELECT chunk_id,
       if(count(fault) = 0, 'loaded', 'failed') AS status,
       count(*) AS n_rows,
       count(fault) AS n_faults,
       arg_min(fault, row_id) FILTER (fault IS NOT NULL) AS first_fault,
       if(count(fault) = 0, count(*), 0) AS n_loaded,
       if(count(fault) = 0, count(DISTINCT target_table), 0) AS n_tables
FROM checked_rows
GROUP BY chunk_id
