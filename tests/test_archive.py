from pyspark.sql.functions import col, input_file_name

from tallyloom.plans.archiving import text_archive_job
from tallyloom.sources.archive import read_ordered_pages, read_first_line
from tests.odd_tables import START
from tests.support import LARGE_TABLE_CONF, settings, stored, write_tables


def test_batch_reads_prune_files_and_large_batches_span_multiple_files(spark, tmp_path):
    line_counts = {**dict.fromkeys(range(40), 2), 40: 20_000, 41: 0}
    data_dir = write_tables(
        tmp_path / "data",
        chunks=[(chunk_id, chunk_id, "a", START) for chunk_id in line_counts],
        chunk_lines=[
            (n, i, f"l{n}.{i}", START)
            for n in line_counts
            for i in range(line_counts[n])
        ],
    )
    with settings(spark, LARGE_TABLE_CONF):
        text_archive_job(spark, data_dir, tmp_path)
    path = f"{tmp_path}/archive"
    archive_df = stored(spark, tmp_path, "archive")

    for batch_id, num_files in ((7, 1), (40, 8), (41, 0)):
        pages_df = read_ordered_pages(spark, path, batch_id)
        lines = [f"L{batch_id}.{i}" for i in range(line_counts[batch_id])]
        files_df = archive_df.where(col("batch_id") == batch_id).select(
            input_file_name()
        )
        assert len(pages_df.inputFiles()) == files_df.distinct().count() == num_files
        assert "\n".join(page.text for page in pages_df.toLocalIterator()) == "\n".join(
            lines
        )
        assert read_first_line(spark, path, batch_id) == next(iter(lines), None)
