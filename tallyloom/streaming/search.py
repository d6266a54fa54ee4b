"""Streaming job that processes document search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.search import with_search_key
from tallyloom.operators.search_index import IndexedCorpus
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import SCHEMAS, read_table, stream_table
from tallyloom.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    append_new_rows,
    process_available,
)

SEARCH_RESULTS_SCHEMA = "search_id bigint, doc_ids array<bigint>, titles array<string>"


def stream_doc_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Process each incoming search exactly once, appending its hits to ``search_results``.

    ``searches`` records requests for deduplication. The corpus is indexed once, under
    ``search_index`` in the store, so each micro-batch reads only candidate documents.
    """
    output = Workspace(spark, output_dir)
    searches_table = output.table(
        "searches", SCHEMAS["search_requests"], by_day_of="asked_at"
    )
    results_table = output.table("search_results", SEARCH_RESULTS_SCHEMA)
    corpus = IndexedCorpus(
        read_table(spark, data_dir, "help_docs"), output.store(store_dir)
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_requests = append_new_rows(
            searches_table, batch_df.distinct(), batch_number, ["search_id"]
        )
        searches = with_search_key(new_requests, col("query_text"), col("max_results"))
        results = corpus.with_hit_lists(searches, "search_id", ["title"]).select(
            "search_id",
            col("hits.doc_id").alias("doc_ids"),
            col("hits.title").alias("titles"),
        )
        results_table.append(results, batch_number)

    process_available(
        stream_table(spark, data_dir, "search_requests", batch_bytes),
        output,
        process_batch,
    )
    return results_table.read()
