"""Collections reports: payment rollups, employer statements, late payment aging and top employers."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.dates import format_year_month
from settlemill.functions.numbers import TOTAL, sum_amounts, total, totals
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.functions.text import UNKNOWN_OFFICE
from settlemill.layouts import ACCOUNT_AMOUNTS, BRANCHES, PAYMENT_TYPES, VALIDATION
from settlemill.operators.history import HAS_EMPLOYER_AND_PERIOD, deduplicate_history
from settlemill.operators.joins import union_all
from settlemill.operators.payments import with_payment_totals
from settlemill.operators.records import field_exprs
from settlemill.sources.tables import read_feed, read_table
from settlemill.storage import materialize

# Maximum days overdue (inclusive) for each aging bucket, except the final open-ended one.
AGING_BUCKETS = {"on_time": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def collections_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up collections by pay month, bank and payment type; ``level`` is the number of grouping columns in a row.

    A row with zero payments is added so that the grand total is returned even when the history is empty.
    """
    payments = deduplicate_history(read_table(spark, data_dir, "payment_history"))
    group_key = ["month", "bank", "record_type"]
    employer_totals = (
        with_columns(payments, month=format_year_month("pay_date"))
        .groupBy(*group_key, "employer")
        .agg(*to_aliased_columns(payments="count(*)", **totals(*ACCOUNT_AMOUNTS)))
    )
    return (
        union_all([employer_totals, spark.sql("SELECT 0L AS payments")])
        .rollup(*group_key)
        .agg(
            *to_aliased_columns(
                level=f"{len(group_key)} - bit_count(grouping_id())",
                payments="sum(payments)",
                employers="count(DISTINCT employer)",
                **totals(*ACCOUNT_AMOUNTS),
            )
        )
        .filter("payments > 0 OR level = 0")
        .select("level", *group_key, "payments", "employers", *ACCOUNT_AMOUNTS)
    )


def employer_period_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main contributions owed for workers, the amount paid and the running balance per employer and period."""

    def read_deduplicated_history(table_name: str) -> DataFrame:
        return deduplicate_history(read_table(spark, data_dir, table_name)).filter(
            HAS_EMPLOYER_AND_PERIOD
        )

    join_key = ["employer", "period"]
    owed_totals = (
        read_deduplicated_history("worker_history")
        .groupBy(join_key)
        .agg(
            *to_aliased_columns(
                workers="count(DISTINCT nss)",
                owed=total(sum_amounts(*BRANCHES, "surcharges")),
            )
        )
    )
    paid_totals = (
        read_deduplicated_history("payment_history")
        .groupBy(join_key)
        .agg(*to_aliased_columns(payments="count(*)", paid=total("main_amount")))
    )
    statement = owed_totals.join(paid_totals, join_key, "full")
    statement = with_columns(
        statement,
        **{
            name: f"coalesce({name}, 0)"
            for name in statement.columns
            if name not in join_key
        },
    )
    return with_columns(
        statement,
        balance=f"cast(sum(paid - owed) OVER (PARTITION BY employer ORDER BY period) AS {TOTAL})",
    )


def late_payment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid settlements by period, bank and aging bucket (days from due date to last payment)."""
    column_exprs = {
        **field_exprs(
            [VALIDATION], "period", "due_date", "main_amount", "pension_amount"
        ),
        **field_exprs(PAYMENT_TYPES, "pay_date"),
    }
    paid_settlements = with_payment_totals(
        read_feed(spark, data_dir),
        VALIDATION,
        column_exprs,
        {"payments": "count(*)", "last_paid": "max(pay_date)"},
    ).filter("payments > 0")
    when_clauses = " ".join(
        f"WHEN delay <= {max_days} THEN '{name}'"
        for name, max_days in AGING_BUCKETS.items()
    )
    bucket_expr = f"CASE WHEN delay IS NULL THEN 'unknown' {when_clauses} ELSE 'over_{max(AGING_BUCKETS.values())}' END"
    return (
        with_columns(paid_settlements, delay="datediff(last_paid, due_date)")
        .groupBy("period", "bank", *to_aliased_columns(bucket=bucket_expr))
        .agg(
            *to_aliased_columns(
                settlements="count(*)",
                **totals("main_amount", "pension_amount"),
                max_delay="max(delay)",
            )
        )
    )


def top_employers_by_delegation(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` employers by amount paid in each delegation, with their share of the delegation total.

    Each task keeps only its local top rows before the shuffle, so a large delegation is never fully sorted.
    """
    employer_totals = (
        deduplicate_history(read_table(spark, data_dir, "payment_history"))
        .filter("employer IS NOT NULL")
        .groupBy("employer")
        .agg(*to_aliased_columns(paid=total(sum_amounts(*ACCOUNT_AMOUNTS))))
    )
    latest_delegations = (
        read_table(spark, data_dir, "employer_history")
        .filter("delegation IS NOT NULL")
        .groupBy("employer")
        .agg(
            *to_aliased_columns(
                delegation="max(struct(processed_at, delegation)).delegation"
            )
        )
    )
    employers = materialize(
        employer_totals.join(latest_delegations, "employer", "left").fillna(
            UNKNOWN_OFFICE, "delegation"
        )
    )
    ranked = with_columns(
        employers,
        position="row_number() OVER (PARTITION BY delegation ORDER BY paid DESC, employer)",
    )
    delegation_totals = employers.groupBy("delegation").agg(
        *to_aliased_columns(all_paid="sum(paid)")
    )
    return (
        ranked.filter(f"position <= {count}")
        .join(delegation_totals, "delegation")
        .selectExpr(
            "delegation",
            "position",
            "employer",
            "paid",
            "try_divide(double(paid), double(all_paid)) AS share",
        )
    )
