SELECT date_trunc('hour', staged_at) AS hour_start, target_table, count(*) AS n_rows,
       CAST(sum(n_filled) AS BIGINT) AS n_values, count(*) FILTER (NOT has_key) AS n_bad_keys
FROM staged
GROUP BY hour_start, target_table
