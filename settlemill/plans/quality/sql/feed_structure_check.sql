SELECT file_name, id, tp_mov, lead(id) OVER file AS next_id, lead(tp_mov) OVER file AS next_type
FROM records
WINDOW file AS (PARTITION BY file_name ORDER BY id)
QUALIFY NOT regexp_full_match(
    tp_mov || '>' || coalesce(next_type, 'end'),
    '(00|10)>(01|11)|01>(02|08|10)|02>03|03>0[345]|04>0[45]|05>06|06>0[78]|0[78]>0[2789]|09>(09|10)|11>(00|end)'
)
