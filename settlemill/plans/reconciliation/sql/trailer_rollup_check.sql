WITH amounts AS (
    UNPIVOT (
        SELECT file_name, id, lot_no, bank, record_type, coalesce(COLUMNS('^r0[678]_.*'), 0)::DECIMAL(28, 2)
        FROM total_records
    ) ON COLUMNS('^r0[678]_.*') INTO NAME field VALUE amount
)
SELECT parent.file_name, parent.id, parent.field, parent.record_type, parent.amount AS stated,
    coalesce(sum(child.amount), 0)::DECIMAL(28, 2) AS children_sum
FROM amounts parent
LEFT JOIN amounts child
    ON child.file_name = parent.file_name AND child.lot_no = parent.lot_no AND child.field = parent.field
    AND child.record_type = if(parent.record_type = '10', '09', '10')
    AND (parent.record_type = '11' OR child.bank IS NOT DISTINCT FROM parent.bank)
WHERE parent.record_type IN ('10', '11')
GROUP BY 1, 2, 3, 4, 5
HAVING stated <> children_sum
