"""Build training sequences from raw documents: filter, deduplicate, decontaminate, mask, pack.

Each stage reads the full output of the previous stage and is written to Parquet before the next
one starts. All stages but the last preserve the input columns and return an empty table for empty
input. Per-stage row counts are recorded in the output's ``step_log``.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR [--resume]
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.jaccard_join import drop_near_duplicates
from tallyloom.llm.jobs import training_labels
from tallyloom.llm.packing import tokenize_into_pieces, pack_pieces
from tallyloom.llm.pii import fit_tagger, detect_and_mask_pii
from tallyloom.llm.pii_examples import create_synthetic_examples
from tallyloom.llm.quality import THRESHOLD, fit_quality_model
from tallyloom.llm.staging import limit_arrow_batch_size
from tallyloom.llm.tables import read_corpus_table
from tallyloom.llm.text_statistics import text_statistics
from tallyloom.llm.tokens import get_tokenizer_path
from tallyloom.operators.durable import DurableSteps
from tallyloom.session import build_session
from tallyloom.sources.store import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop the documents it rejects.

    Null text is scored as empty, and long text is not truncated. Duplicate rows are kept or dropped
    together. With no labels, all documents are kept. Extra columns pass through regardless of name.
    """
    limit_arrow_batch_size(spark)
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    return docs.where(model.probability(text_statistics("text")) >= THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents match at a Jaccard similarity threshold of 0.8 on five-word shingles. Null and blank
    texts never match and are kept, and long text is not truncated. Duplicate rows are reduced to
    one. Extra columns pass through regardless of name.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Null and empty texts never match. Duplicate rows are kept or dropped together. Extra columns
    pass through regardless of name.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``.

    No rows are dropped, and rows with no PII or with null text are unchanged. Long text is scanned
    in full. Extra columns pass through regardless of name.
    """
    limit_arrow_batch_size(spark)
    masked = detect_and_mask_pii("text", fit_tagger(create_synthetic_examples(spark)))[
        "masked"
    ]
    updates = {"text": masked, "n_chars": length(masked)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence.

    Every row is packed; null or empty text yields only the end token. Only texts longer than one
    sequence are split, and extra columns are ignored. For one row per sequence, pass the result to
    ``assemble_sequences``.
    """
    limit_arrow_batch_size(spark)
    pieces = tokenize_into_pieces(docs, get_tokenizer_path())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents``, write each to ``steps/NAME``, and return the final output.

    With ``resume``, skip the stages that an interrupted run already completed in ``output_dir``.
    """
    steps = DurableSteps(Workspace(spark, output_dir), resume)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = steps.run(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--resume", action="store_true")
    options = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        options.tables_dir,
        options.output_dir,
        options.resume,
    )
