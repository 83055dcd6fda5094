WITH written AS (
    SELECT split_part(file_name, '.', 1) AS stem, processed_at AS run_at,
        count(*) FILTER (kept_in = 'employer') AS employers, count(*) FILTER (kept_in = 'worker') AS workers,
        count(*) FILTER (kept_in = 'payment') AS payments, count(*) FILTER (copy_no > 1) AS surplus,
        count(DISTINCT kept_in) AS histories
    FROM (
        SELECT file_name, processed_at, 'employer' AS kept_in, row_number() OVER (PARTITION BY h) AS copy_no
        FROM employer_history h
        UNION ALL
        SELECT file_name, processed_at, 'worker', row_number() OVER (PARTITION BY h) FROM worker_history h
        UNION ALL
        SELECT file_name, processed_at, 'payment', row_number() OVER (PARTITION BY h) FROM payment_history h
    ) GROUP BY ALL
),
reported AS (
    SELECT split_part(file_name, '.', 1) AS stem, run_started_at AS run_at,
        count(DISTINCT [db_table]) FILTER (detail <> '') AS failed
    FROM step_outcomes WHERE file_name IS NOT NULL GROUP BY ALL
),
logged AS (
    SELECT nom_archivo AS stem, fec_carga_dm AS run_at, bool_or(cve_estatuscarga = 1) AS is_done
    FROM load_log WHERE cve_tabladm = 20 AND nom_archivo IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT * FROM written FULL JOIN reported USING (stem, run_at) FULL JOIN logged USING (stem, run_at)
)
SELECT stem, run_at, coalesce(employers, 0) AS employer_rows, coalesce(workers, 0) AS worker_rows,
    coalesce(payments, 0) AS payment_rows, coalesce(surplus, 0) AS surplus_rows, coalesce(failed, 0) AS failed_tables,
    coalesce(is_done, false) AS done,
    CASE
        WHEN EXISTS (SELECT 1 FROM done_loads WHERE nom_archivo = stem AND fec_carga_dm > run_at) THEN 'superseded'
        WHEN is_done IS NOT TRUE THEN 'unfinished'
        WHEN failed > 0 THEN 'failed_steps'
        WHEN histories < 3 THEN 'partial'
        WHEN surplus > 0 THEN 'doubled'
        ELSE 'sound' END AS status
FROM runs
