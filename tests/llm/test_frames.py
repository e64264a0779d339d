from pyspark.sql import functions as F

from lullwatch.llm.frames import add_row_numbers
from tests.compare import collect_sorted_rows


def test_row_numbers_follow_sort_order_with_ties_and_nulls(spark):
    keys = [
        None,
        None,
        "",
        "b",
        "b",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
        *(f"a{i:03d}" for i in range(900)),
    ]
    numbered_df, row_count = add_row_numbers(
        spark.createDataFrame([(key,) for key in keys], "_block string"),
        ["_block"],
        "n",
    )
    assert row_count == len(keys)
    assert collect_sorted_rows(numbered_df, "n", "_block") == list(
        enumerate([None, None, *sorted(keys[2:])])
    )


def test_row_numbering_avoids_partition_skew(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    numbered_df, _ = add_row_numbers(
        spark.range(50_000).selectExpr("id * id * id AS id"), ["id"], "n"
    )
    partition_sizes = collect_sorted_rows(
        numbered_df.filter("n >= 0").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (17_000,)
