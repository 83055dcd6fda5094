WITH RECURSIVE shared AS (
    SELECT DISTINCT employer, kind, value FROM (UNPIVOT employer_history ON tax_id, phone INTO NAME kind VALUE value)
    WHERE employer IS NOT NULL AND trim(value, '0 ') <> ''
),
reach (employer, other) AS (
    SELECT employer, employer FROM employer_history WHERE employer IS NOT NULL
    UNION
    SELECT reach.employer, there.employer
    FROM reach JOIN shared here ON here.employer = other JOIN shared there USING (kind, value)
)
SELECT employer, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY employer
