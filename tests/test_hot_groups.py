"""Test that operators return correct results and keep tasks balanced on skewed data."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from tallyloom.operators import joins
from tallyloom.operators.chunks import chunk_pages, merge_segments
from tallyloom.operators.joins import lookup, salted_lookup
from tallyloom.operators.ordering import (
    BLOCK_COLUMN,
    BLOCK_BITS,
    collect_ordered_values,
    assign_blocks_by_position,
    add_preceding_values,
    assign_blocks_by_range,
    add_exclusive_prefix_sums,
)
from tallyloom.operators.pages import PAGE_SIZE, explode_positions
from tallyloom.operators.text_store import fingerprint_chunks
from tests.support import (
    LARGE_TABLE_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    shuffle_reads,
)

ROW_COUNT = 9 << BLOCK_BITS


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows, spanning several blocks with gaps."""
    return spark.range(-100, ROW_COUNT, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(floor(col("id") / 50)).alias("key"),
        col("id").alias("position"),
        pmod(F.hash("id"), lit(7)).alias("amount"),
    )


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by_range", [False, True])
def test_exclusive_prefix_sums_match_window_function(skewed, by_range):
    blocks_df = (
        assign_blocks_by_range(skewed, ["key"], ["position"])
        if by_range
        else assign_blocks_by_position(skewed, "position")
    )
    result_df = add_exclusive_prefix_sums(
        blocks_df, ["key"], ["position"], {"before": col("amount")}
    )
    window_sum = F.sum("amount").over(
        Window.partitionBy("key").orderBy("position")
    ) - col("amount")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.withColumn("before", window_sum)
    )
    assert max_partition_fraction(result_df) < 0.3


def test_range_blocks_split_ties_in_leading_sort_column(skewed):
    blocks_df = assign_blocks_by_range(
        skewed.withColumn("time", lit(1)), ["key"], ["time", "position"]
    )
    assert blocks_df.where("key = 0").select(BLOCK_COLUMN).distinct().count() > 2


def test_preceding_values_cross_block_boundaries(spark):
    df = spark.range(ROW_COUNT // 4).withColumn("key", lit(1))
    actual = add_preceding_values(df, ["key"], "id", col("id"), 3, "before").collect()
    assert sorted(row.id for row in actual) == list(range(ROW_COUNT // 4))
    assert all(row.before == list(range(max(row.id - 3, 0), row.id)) for row in actual)


def test_collect_ordered_values_sorts_across_blocks_and_preserves_nulls(spark):
    values = [None if i % 5 == 0 else i % 3 for i in range(60)]
    rows = [(1, (i - 30) * 1000, value) for i, value in enumerate(values)] * 2
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "key int, position long, value int")
    assert (
        collect_ordered_values(df, ["key"], "position", "value", "values").first()[
            "values"
        ]
        == values
    )


def test_explode_positions_distributes_large_count_across_partitions(spark):
    counts = {1: 200 * PAGE_SIZE + 1, 2: PAGE_SIZE, 3: 1, 4: 0, 5: -7, 6: None}
    df = spark.createDataFrame(counts.items(), "key int, size int")
    exploded_df = explode_positions(df, ["key"], col("size"), "n")
    stats_df = exploded_df.groupBy("key").agg(
        count("*"), count_distinct("n"), F.min("n"), F.max("n")
    )
    assert collect_sorted_rows(stats_df) == [
        (key, n, n, 0, n - 1) for key, n in counts.items() if key < 4
    ]
    assert max_partition_fraction(exploded_df) < 0.25


def test_lookup_uses_skew_join_between_aggregations(spark, skewed):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, small_partition_conf):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(
            F.max("count"), count("position"), F.max("position")
        )
        assert all(row[1] == row[2] for row in totals_df.collect())
        assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 100)
    lookup_df = skewed.groupBy("key").count().where(col("key") % 2 == 0)
    lookup_df = lookup_df.withColumn("key", col("key").cast("int"))
    result_df = salted_lookup(skewed, lookup_df, ["key"], "position", how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(result_df) < 0.25


def test_lookup_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(None, "a"), (0, "b")], "key int, value string")
    result_df = lookup(df, df.withColumnRenamed("value", "other"), ["key"])
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        [(None, "a", None), (0, "b", "b")]
    )


@pytest.fixture
def heavy_chunk(skewed):
    lines_df = skewed.toDF("chunk_id", "line_no", "line").withColumn(
        "line", F.hex("line")
    )
    return lines_df.select("chunk_id").distinct(), lines_df


def test_chunk_pages_distributes_large_chunk_across_partitions(heavy_chunk):
    assert (
        max_partition_fraction(chunk_pages(*heavy_chunk).select(explode("lines")))
        < 0.25
    )


def test_merge_segments_scans_lines_once(spark, heavy_chunk, tmp_path):
    chunks_df, lines_df = heavy_chunk
    lines_df.write.parquet(str(tmp_path / "lines"))
    segments_df = merge_segments(
        chunks_df, spark.read.parquet(str(tmp_path / "lines")), 50
    )
    assert sum(row.lines for row in segments_df.collect()) == lines_df.count()
    assert get_physical_plan(segments_df).count("FileScan") == 1


@pytest.mark.parametrize(
    "operator",
    [chunk_pages, fingerprint_chunks, partial(merge_segments, segment_lines=50)],
)
def test_large_chunk_with_sparse_line_numbers_does_not_skew_shuffle(
    spark, heavy_chunk, operator
):
    chunks_df, lines_df = heavy_chunk
    sparse_df = lines_df.withColumn("line_no", col("line_no") * 10_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}), shuffle_reads(
        spark
    ) as stages:
        operator(chunks_df.withColumn("code_version", lit("a")), sparse_df).toArrow()
    large_stages = [
        task_reads for task_reads in stages if sum(task_reads) > ROW_COUNT / 4
    ]
    assert large_stages and all(
        max(task_reads) < 0.25 * sum(task_reads) for task_reads in large_stages
    )
