"""Cluster related employer registrations and insurance numbers using connected components."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.sql import with_columns, matches_fully, to_aliased_columns
from settlemill.operators.components import find_cluster_roots
from settlemill.operators.joins import attach
from settlemill.sources.tables import read_table
from settlemill.storage import materialize


def employer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers transitively linked by a tax ID or phone number, ignoring blank and all-zero values."""
    history = read_table(spark, data_dir, "employer_history").filter(
        "employer IS NOT NULL"
    )
    edges = history.unpivot("employer", ["tax_id", "phone"], "kind", "value").filter(
        f"NOT {matches_fully('value', '[0 ]*')}"
    )
    roots = find_cluster_roots(edges, "employer", ["kind", "value"])
    members = (
        history.select("employer")
        .distinct()
        .join(roots, "employer", "left")
        .selectExpr("employer", "coalesce(root, employer) AS root")
    )
    return attach(members, roots.groupBy("root").count(), ["root"], "left").selectExpr(
        "employer", "root AS cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )


def worker_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster insurance numbers transitively linked by a personal ID, treating each cluster as one person."""
    identities = materialize(
        read_table(spark, data_dir, "worker_history")
        .filter("nss IS NOT NULL")
        .selectExpr(
            "nss", "if(trim(person_id) = '', NULL, person_id) AS person_id", "employer"
        )
        .distinct()
    )
    roots = find_cluster_roots(
        identities.filter("person_id IS NOT NULL"), "nss", ["person_id"]
    )
    identities = with_columns(
        attach(identities, roots, ["nss"], "left"), main_nss="coalesce(root, nss)"
    )
    cluster_stats = identities.groupBy("main_nss").agg(
        *to_aliased_columns(
            nss_count="count(DISTINCT nss)",
            person_id_count="count(DISTINCT person_id)",
            employers="count(DISTINCT employer)",
        )
    )
    return attach(
        identities.select("nss", "main_nss").distinct(), cluster_stats, ["main_nss"]
    )
