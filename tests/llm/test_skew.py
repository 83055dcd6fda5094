from settlemill.llm.columns import deterministic_uniform
from settlemill.llm.skew import KeySalter
from tests.support import to_multiset


def test_salting_spreads_hot_key_and_matches_unsalted_join(spark):
    df = spark.range(48_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    summary_df = (
        df.filter("key != 7")
        .groupBy("key")
        .count()
        .selectExpr("key", "count AS rows", "key * 2 AS double")
    )
    salter = KeySalter(summary_df, "key")
    group_sizes = to_multiset(
        salter.deal(df, deterministic_uniform(0, "id")).select("key", "lane")
    )
    assert max(group_sizes.values()) < 3000 and {
        salt for key, salt in group_sizes if key != -1
    } == {0}
    assert to_multiset(
        salter.attach(df, deterministic_uniform(0, "id"))
    ) == to_multiset(df.join(summary_df.drop("rows"), "key", "left"))
