"""Upserts for the master tables, which hold one current row per employer and per job.

A merge keeps the maximum row per key under a total ordering. Because this is an aggregation, hot keys are reduced
before the shuffle, and the result is the same however the feeds are ordered, batched or replayed.

Only existing rows whose key appears in the feed are merged, and only buckets with changed rows are rewritten.
Existing rows keep their bucket, so the bucket count can change at any time. To recover from an interrupted merge,
rerun it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from settlemill.functions.dates import OPEN_END, period_start
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import EMPLOYER_HEADER, TERMINATION, WORKER
from settlemill.operators.feed import Feed
from settlemill.operators.history import HAS_EMPLOYER_AND_PERIOD
from settlemill.operators.joins import union_all
from settlemill.operators.payments import get_paid_movements, get_paid_records
from settlemill.operators.records import field_exprs
from settlemill.sinks.tables import Table
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_feed, read_table
from settlemill.storage import Scratch

# Ordering columns used to pick the latest row per key, highest priority first. The period comes first so that
# late-arriving data for an old period never overwrites newer data.
EMPLOYER_ATTRIBUTES = ("tax_id", "employer_name", "postcode", "risk_premium")
EMPLOYER_ORDER = ("period", "transfer_date", "from_feed", *EMPLOYER_ATTRIBUTES)
JOB_ORDER = ("period", "transfer_date", "from_feed", "salary")
JOB_KEY = ["nss", "employer"]

_IS_VALID_JOB = f"nss IS NOT NULL AND {HAS_EMPLOYER_AND_PERIOD}"


def employer_master_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's loaded employer headers into the employer master, which is seeded from the history.

    Returns the master with an ``action`` column showing whether feeds have inserted, updated or kept each row.
    """
    master = Warehouse(spark, output).master("employer_master")
    history = read_table(spark, data_dir, "employer_history").filter(
        HAS_EMPLOYER_AND_PERIOD
    )
    master.seed(
        _get_latest_employers(
            with_columns(
                history, from_feed="false", in_history="true", **master.partition
            )
        )
    )
    upsert_employers(master, read_feed(spark, data_dir))
    action_expr = "CASE WHEN NOT in_history THEN 'inserted' WHEN from_feed THEN 'updated' ELSE 'kept' END"
    return master.read().selectExpr(
        "employer",
        "period",
        "transfer_date",
        *EMPLOYER_ATTRIBUTES,
        f"{action_expr} AS action",
    )


def upsert_employers(master: Table, feed: Feed) -> None:
    """Upsert a feed's employer headers into the employer master."""
    columns = field_exprs([EMPLOYER_HEADER], "employer", "period", *EMPLOYER_ATTRIBUTES)
    headers = get_paid_records(feed, [EMPLOYER_HEADER], columns).filter(
        HAS_EMPLOYER_AND_PERIOD
    )
    changes = with_columns(headers, from_feed="true", in_history="false")
    with Scratch(master.spark) as scratch:
        buckets, merged = _compute_bucket_updates(
            master, changes, ["employer"], _get_latest_employers, scratch
        )
        if buckets:
            master.replace_partitions(merged)


def worker_latest_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the table of current jobs and salaries, and return that table.

    The table is derived from a ledger that is seeded from the history and retains terminated jobs as tombstones,
    with their latest termination date. Otherwise, late-arriving data for an old period would reinsert a deleted job.
    """
    warehouse = Warehouse(spark, output)
    ledger = warehouse.master("job_ledger")
    jobs = warehouse.master("current_jobs")
    history = read_table(spark, data_dir, "worker_history").filter(_IS_VALID_JOB)
    ledger.seed(
        _get_latest_jobs(
            with_columns(
                history,
                from_feed="false",
                left_on="cast(NULL AS date)",
                **ledger.partition,
            )
        )
    )
    jobs.seed(_get_active_jobs(ledger.read()))
    upsert_jobs(ledger, jobs, read_feed(spark, data_dir))
    return jobs.read().drop("bucket")


def upsert_jobs(ledger: Table, jobs: Table, feed: Feed) -> None:
    """Merge a feed's worker records and terminations into ``jobs`` and ``ledger``, writing the ledger last."""
    workers = get_paid_records(
        feed, [WORKER], field_exprs([WORKER], *JOB_KEY, "period", "salary")
    ).filter(_IS_VALID_JOB)
    terminations = (
        get_paid_movements(feed, TERMINATION)
        .filter(f"movement_date != DATE '{OPEN_END}'")
        .selectExpr(*JOB_KEY, "movement_date AS left_on")
    )
    entries = union_all([with_columns(workers, from_feed="true"), terminations])
    with Scratch(ledger.spark) as scratch:
        buckets, merged = _compute_bucket_updates(
            ledger, entries, JOB_KEY, _get_latest_jobs, scratch
        )
        if buckets:
            merged = scratch.keep(merged)
            active_jobs = _get_active_jobs(merged)
            jobs.replace_partitions(active_jobs)
            jobs.empty_partitions(buckets - _collect_buckets(active_jobs), jobs.columns)
            ledger.replace_partitions(merged)


def _compute_bucket_updates(
    master: Table,
    entries: DataFrame,
    key_cols: list[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> tuple[set[Row], DataFrame]:
    """Return the buckets changed by ``entries`` and the full merged contents of those buckets."""
    existing = master.read()
    entries = scratch.keep(deduplicate(with_columns(entries, bucket="int(NULL)")))
    matched = scratch.keep(
        existing.join(entries, key_cols, "left_semi").select(entries.columns)
    )
    changed = deduplicate(matched.union(entries)).subtract(matched)
    changed = scratch.keep(
        with_columns(changed, bucket=f"coalesce(bucket, {master.partition['bucket']})")
    )
    buckets = _collect_buckets(changed)
    unchanged = existing.filter(
        existing["bucket"].isin([row.bucket for row in buckets])
    ).join(changed, key_cols, "left_anti")
    return buckets, unchanged.unionByName(changed)


def _collect_buckets(df: DataFrame) -> set[Row]:
    return set(df.select("bucket").distinct().collect())


def _get_active_jobs(ledger: DataFrame) -> DataFrame:
    active_jobs = ledger.filter(
        f"period IS NOT NULL AND (left_on IS NULL OR left_on < {period_start('period')})"
    )
    source = to_aliased_columns(source="if(from_feed, 'feed', 'history')")
    return active_jobs.select(
        *JOB_KEY, "period", "transfer_date", "salary", *source, "bucket"
    )


def _get_latest_employers(candidates: DataFrame) -> DataFrame:
    return _get_latest_per_key(
        candidates, ["employer"], EMPLOYER_ORDER, in_history="any(in_history)"
    )


def _get_latest_jobs(entries: DataFrame) -> DataFrame:
    return _get_latest_per_key(entries, JOB_KEY, JOB_ORDER, left_on="max(left_on)")


def _get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return each key's maximum ``order_cols`` tuple (nulls sort lowest), its ``aggregates`` and its bucket."""
    aggregates |= {"bucket": "min(bucket)"}
    latest = df.groupBy(*key_cols).agg(
        *to_aliased_columns(
            winner=f"max(struct({', '.join(order_cols)}))", **aggregates
        )
    )
    return latest.select(*key_cols, "winner.*", *aggregates)
