"""Profile record fields and detect data lost during parsing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.dates import format_year_month
from settlemill.functions.sql import with_columns, literal, to_aliased_columns, is_in
from settlemill.layouts import (
    CODE,
    INCIDENCE,
    LAYOUTS,
    NO_DIAGNOSTIC,
    OUTCOME_LAYOUT,
    PAYMENT_TYPES,
    RECORD_TYPES,
    RESULT_ACCEPTED,
    Field,
    FieldType,
)
from settlemill.operators.joins import attach
from settlemill.operators.records import (
    case_by_record_type,
    decode,
    field_slice,
    field_value,
    value_of,
)
from settlemill.sources.tables import read_feed

# Fields that the legacy loader, which populated the older history, parsed differently from the layout.
LEGACY_FIELD_OVERRIDES = {
    ("01", "origin_type"): {"start": 3},
    ("02", "delegation"): {"kind": CODE},
    ("03", "share_old_age"): {"kind": FieldType(lambda value: "0")},
    ("05", "work_risk"): {"length": 3},
    ("05", "diag_3"): {"length": 2},
    ("06", "result"): {"length": 3},
    ("06", "refund_10"): {"start": 228},
    ("07", "employer"): {"start": 1},
    ("07", "pension_amount"): {"start": 83},
    ("07", "housing_amount"): {"start": 71},
}


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and unparseable values in each numeric and date field, which the load does not report.

    Each record is encoded as a string with one quality code per field. Most records share the same few strings,
    so these are aggregated before being exploded by field.
    """
    fields_by_type = {
        record_type: [field for field in layout.values() if field.kind.well_formed]
        for record_type, layout in LAYOUTS.items()
        if record_type != INCIDENCE
    }
    codes_expr = case_by_record_type(
        {
            tp_mov: f"concat({', '.join(map(_quality_code_expr, fields))})"
            for tp_mov, fields in fields_by_type.items()
        }
    )
    field_names_expr = case_by_record_type(
        {
            tp_mov: f"array({', '.join(literal(field.name) for field in fields)})"
            for tp_mov, fields in fields_by_type.items()
        }
    )
    feed = read_feed(spark, data_dir)
    records = decode(
        feed.lines.filter(is_in("tp_mov", fields_by_type)), {"verdicts": codes_expr}
    )
    counts = records.groupBy("file_name", "tp_mov", "verdicts").count()
    return (
        attach(counts, feed.files, ["file_name"], "left_semi")
        .selectExpr(
            "tp_mov AS record_type",
            "verdicts",
            "count",
            f"posexplode({field_names_expr}) AS (place, field)",
        )
        .groupBy("record_type", "field")
        .agg(
            *to_aliased_columns(
                records="sum(count)",
                blank="sum(if(substring(verdicts, place + 1, 1) = 'b', count, 0))",
                unreadable="sum(if(substring(verdicts, place + 1, 1) = 'u', count, 0))",
            )
        )
    )


def shipped_layout_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and files that a backfill would change for each entry in ``LEGACY_FIELD_OVERRIDES``."""
    diff_exprs, summary_exprs = {}, []
    for index, ((record_type, name), overrides) in enumerate(
        LEGACY_FIELD_OVERRIDES.items()
    ):
        field = LAYOUTS[record_type][name]
        matches_type = is_in(
            "tp_mov", PAYMENT_TYPES if record_type in PAYMENT_TYPES else [record_type]
        )
        differs = (
            f"NOT ({field_value(field)} <=> {field_value(replace(field, **overrides))})"
        )
        diff_exprs[f"differs_{index}"] = f"if({matches_type}, {differs}, NULL)"
        summary_exprs.append(
            f"struct('{record_type}' AS record_type, '{name}' AS field, coalesce(sum(records_{index}), 0) AS records, "
            f"coalesce(sum(differing_{index}), 0) AS differing, count_if(differing_{index} > 0) AS files)"
        )
    indices = range(len(LEGACY_FIELD_OVERRIDES))
    feed = read_feed(spark, data_dir)
    counts_by_file = (
        decode(feed.lines, diff_exprs)
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                **{f"records_{index}": f"count(differs_{index})" for index in indices}
            ),
            *to_aliased_columns(
                **{
                    f"differing_{index}": f"count_if(differs_{index})"
                    for index in indices
                }
            ),
        )
    )
    accepted_counts = attach(counts_by_file, feed.files, ["file_name"], "left_semi")
    return accepted_counts.selectExpr(
        f"array({', '.join(summary_exprs)}) AS readings"
    ).selectExpr("inline(readings)")


def diagnostic_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnostic codes on records the sender did not accept, by month, bank, record type and result."""
    result_column, *diagnostic_columns = OUTCOME_LAYOUT
    outcome_exprs = {
        name: value_of("resto", field) for name, field in OUTCOME_LAYOUT.items()
    }
    records = read_feed(spark, data_dir).carried(
        RECORD_TYPES, outcome_exprs, where=f"{result_column} != '{RESULT_ACCEPTED}'"
    )
    codes_expr = f"array_except(array({', '.join(diagnostic_columns)}), array(NULL, '{NO_DIAGNOSTIC}'))"
    return (
        with_columns(
            records,
            month=format_year_month("transfer_date"),
            record_type="tp_mov",
            code=f"explode_outer({codes_expr})",
        )
        .groupBy("month", "bank", "record_type", result_column, "code")
        .agg(*to_aliased_columns(records="count(*)", files="count(DISTINCT file_name)"))
    )


def _quality_code_expr(field: Field) -> str:
    """Build a SQL expression that classifies a field as valid (``.``), blank (``b``) or unparseable (``u``)."""
    raw_value = field_slice(field)
    return f"CASE WHEN {field.kind.well_formed(raw_value)} THEN '.' WHEN trim({raw_value}) != '' THEN 'u' ELSE 'b' END"
