WITH prescriptions AS (
    SELECT id,
           CAST(max(amount) FILTER (place = 1) AS INTEGER) AS medicine_code,
           CAST(max(moment) FILTER (place = 2) AS DATE) AS issued_on,
           CAST(max(amount) FILTER (place = 3 AND amount BETWEEN 1 AND 3650) AS INTEGER) AS days
    FROM current_rows JOIN staged_cells USING (row_id, target_table)
    WHERE target_table = 'practice_prescriptions'
    GROUP BY id, row_id
    HAVING medicine_code IS NOT NULL AND issued_on IS NOT NULL AND days IS NOT NULL
),
starts AS (
    SELECT DISTINCT id, medicine_code, issued_on AS started_on FROM prescriptions own
    WHERE NOT EXISTS (SELECT 1 FROM prescriptions other
                      WHERE other.id = own.id AND other.medicine_code = own.medicine_code
                        AND other.issued_on < own.issued_on AND own.issued_on <= other.issued_on + other.days + 29)
)
SELECT own.id AS eid, own.medicine_code, started_on, max(issued_on + days - 1) AS ended_on, count(*) AS n_prescriptions
FROM prescriptions own
ASOF JOIN starts ON own.id = starts.id AND own.medicine_code = starts.medicine_code AND issued_on >= started_on
GROUP BY 1, 2, 3
