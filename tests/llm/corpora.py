"""Small synthetic corpora and helpers for comparing results."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """block bucket key row salt start words target id_hash text_hash node component digest
    goes item piece part ids score spans masked statistics label n_tokens _salt""".split()


def prose(num_words, seed):
    """Generate deterministic text from random synthetic words."""
    rng = Random(seed)
    syllables = "an ber co de él fi ga ho is ju ka lo mü ne or pa qui ro st tu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def edited(text, num_edits, seed):
    """Replace randomly chosen words in the text with new tokens."""
    rng, words = Random(seed), text.split(" ")
    for edit_no in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_no}"
    return " ".join(words)


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from the rows, adding any missing CONFLICTING_COLUMN_NAMES columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows(df, expected):
    assert sorted(plain(df.collect()), key=repr) == sorted(plain(expected), key=repr)


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString()))
