SELECT file_name, lot_no, field, last(@count(start, 7) ORDER BY id) FILTER (tp_mov = '11') AS stated,
    count(*) FILTER (tp_mov LIKE counted) AS found
FROM (
    SELECT *, unnest(range(224, 266, 7)) AS start, unnest(['%', '02', '07', '08', '01', '10']) AS counted,
        unnest(['record', 'settlement', 'electronic', 'paper', 'bank', 'bank_total']) || '_count' AS field
    FROM records
)
GROUP BY file_name, lot_no, field
HAVING stated IS DISTINCT FROM found
