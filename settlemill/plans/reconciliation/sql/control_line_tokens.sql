WITH lines AS (
    SELECT DISTINCT control_file,
        tipo_registro || casos || cuatro_ramos || act_recargos || rcv || act_recargos_rcv || status AS joined_line
    FROM control_figures
),
split AS (
    SELECT *, [word FOR word IN string_split(joined_line, ' ') IF word <> ''] AS words
    FROM lines WHERE joined_line IS NOT NULL
)
SELECT control_file, joined_line, len(words)::INTEGER AS tokens,
    nullif(regexp_extract(substring(words[1], 5, 2), '\d\d'), '') AS record_type,
    try_cast(regexp_extract(replace(words[2], ',', ''), '^\d{1,15}$') AS BIGINT) AS cases,
    try_cast(regexp_extract(replace(words[3], ',', ''), '^-?\d{1,15}(\.\d\d?)?$') AS DECIMAL(18, 2)) AS main,
    try_cast(regexp_extract(replace(words[5], ',', ''), '^-?\d{1,15}(\.\d\d?)?$') AS DECIMAL(18, 2)) AS pension
FROM split
