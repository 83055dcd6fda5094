WITH RECURSIVE shared AS (
    SELECT DISTINCT nss, person_id FROM worker_history WHERE nss IS NOT NULL AND trim(person_id, ' ') <> ''
),
reach (nss, other) AS (
    SELECT nss, nss FROM worker_history WHERE nss IS NOT NULL
    UNION
    SELECT reach.nss, there.nss FROM reach JOIN shared here ON here.nss = other JOIN shared there USING (person_id)
)
SELECT reach.nss, min(other) AS main_nss, count(DISTINCT other) AS nss_count,
    count(DISTINCT person_id) FILTER (trim(person_id, ' ') <> '') AS person_id_count,
    count(DISTINCT employer) AS employers
FROM reach JOIN worker_history ON worker_history.nss = other
GROUP BY reach.nss
