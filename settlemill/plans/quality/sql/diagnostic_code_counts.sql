WITH refused AS (
    SELECT *, list_distinct([nullif(diag_1, '000'), nullif(diag_2, '000'), nullif(diag_3, '000')]) AS codes
    FROM records WHERE result <> '01'
)
SELECT strftime(transfer_date, '%Y-%m') AS month, bank, record_type, result, code,
    count(*) AS records, count(DISTINCT file_name) AS files
FROM (SELECT *, unnest(if(len(codes) = 0, [NULL], codes)) AS code FROM refused)
GROUP BY ALL
