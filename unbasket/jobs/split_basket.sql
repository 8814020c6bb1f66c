SELECT chunk_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS n_records,
       CAST(sum(length(line_text)) AS BIGINT) AS n_chars
FROM (SELECT *, (row_number() OVER (ORDER BY line_id) - 1) // 1000 AS chunk_no FROM basket_lines WHERE line_no <> 1)
GROUP BY chunk_no
