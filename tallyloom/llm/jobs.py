"""Jobs that run each operator on its full input table, given a session and a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, sha2, transform

from tallyloom.functions.arrays import length, total
from tallyloom.llm.decontamination import find_benchmark_items
from tallyloom.llm.hard_negatives import build_angle_index, mine_hard_negatives
from tallyloom.llm.jaccard_join import find_similar_groups
from tallyloom.llm.license_notices import create_license_templates
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.merkle import build_merkle_manifest
from tallyloom.llm.minhash_dedup import find_minhash_groups
from tallyloom.llm.packing import tokenize_into_pieces, pack_pieces
from tallyloom.llm.pii import PATTERN, find_personal_data, fit_tagger
from tallyloom.llm.pii_examples import create_synthetic_examples
from tallyloom.llm.pii_patterns import PATTERN_KINDS
from tallyloom.llm.quality import fit_quality_model, score_quality
from tallyloom.llm.staging import limit_arrow_batch_size
from tallyloom.llm.suffix_dedup import remove_duplicate_substrings
from tallyloom.llm.tables import read_corpus_table
from tallyloom.llm.tokens import count_tokens, get_tokenizer_path
from tallyloom.llm.top_k import top_k
from tallyloom.llm.url_filter import apply_url_rules

URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    ) AS rules (host, path, verdict)
"""

QUANTIZATION_STEPS = 256
QUERY_SAMPLE_INTERVAL = 50
ANCHOR_SAMPLE_INTERVAL = 100
NUM_FOLDS = 5


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_items(_read_documents(spark, data_dir), items)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbors of every 50th embedding by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        k,
        QUANTIZATION_STEPS,
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        _read_documents_for_udf(spark, data_dir), tokenizer_path or get_tokenizer_path()
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return length(F.filter(pattern_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    pattern_spans = F.filter("spans", lambda span: span["source"] == PATTERN)
    detections = find_personal_data(
        _read_documents_for_udf(spark, data_dir),
        fit_tagger(create_synthetic_examples(spark)),
    )
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which common license texts, headers or notices each document contains."""
    return scan_licenses(
        _read_documents(spark, data_dir), create_license_templates(spark)
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(
        _read_documents_for_udf(spark, data_dir), tokenizer_path or get_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating substrings of 100+ bytes."""
    span_lengths = transform("spans", lambda span: span["end"] - span["start"])
    return remove_duplicate_substrings(_read_documents_for_udf(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total(span_lengths).alias("n_removed"),
        length("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one fifth of the labels held out, then score every document."""
    documents = _read_documents_for_udf(spark, data_dir)
    model = fit_quality_model(documents, training_labels(spark, data_dir))
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_similar_groups(
        _read_documents(spark, data_dir), width=4, threshold=0.85
    )


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle leaf and inclusion proof, with one subtree per language."""
    return build_merkle_manifest(_read_documents(spark, data_dir))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents with MinHash at a Jaccard threshold of 0.85 on three-word shingles."""
    return find_minhash_groups(
        _read_documents_for_udf(spark, data_dir), width=3, threshold=0.85
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest positives and their hard negatives for every 100th embedding."""
    return mine_training_triplets(read_corpus_table(spark, data_dir, "embeddings"))


def mine_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine hard negatives from labeled vectors, using every 100th vector as an anchor."""
    index = build_angle_index(vectors, QUANTIZATION_STEPS)
    return mine_hard_negatives(index, col("vec_id") % ANCHOR_SAMPLE_INTERVAL == 0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_documents_for_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the Arrow batch size and read the documents, for jobs that pass text to Python UDFs."""
    limit_arrow_batch_size(spark)
    return _read_documents(spark, data_dir)


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        benchmark_contamination,
        nearest_vectors,
        token_counts,
        personal_data_report,
        license_report,
        packing_plan,
        repeated_passages,
        quality_scores,
        near_duplicate_groups,
        corpus_manifest,
        minhash_duplicates,
        hard_negatives,
    )
}


def equivalent_sql() -> dict[str, str]:
    """Return DuckDB queries over the input tables for the jobs with an exact SQL equivalent."""
    files = (resources.files("tallyloom.llm") / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
