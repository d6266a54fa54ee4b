import json
import zlib
from functools import reduce
from itertools import product
from operator import xor

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyloom.functions.arrays import take_first
from tallyloom.functions.checksum import crc32_contribution
from tallyloom.functions.html import escape_html
from tallyloom.functions.strict_json import (
    ANY_INTEGER,
    INTEGER,
    LIMIT,
    LONG_MAX,
    NUMBER,
    Argument,
    parse_arguments,
    parse_string_array,
)
from tallyloom.functions.text import (
    byte_count,
    render_template,
    first_line,
    line_count,
    word_count,
)

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, texts, *columns):
    df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        *columns
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in df.collect()]


def test_word_and_line_separators_match_python(spark):
    texts = [f"a{chr(code)}b" for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    actual = evaluate(spark, texts, word_count("text"), first_line("text"))
    assert actual == [(len(text.split()), text.splitlines()[0]) for text in texts]


@few_examples
@given(st.lists(st.text(), min_size=40))
def test_word_line_and_byte_counts_match_python(spark, texts):
    actual = evaluate(
        spark, texts, word_count("text"), line_count("text"), byte_count("text")
    )
    assert actual == [
        (len(t.split()), len(t.split("\n")), len(t.encode())) for t in texts
    ]


def test_take_first_matches_python_slicing(spark):
    cases = list(product([[], [1], [1, 2, 3]], [-(2**62), -4, -1, 0, 2, 3, 2**62]))
    df = spark.createDataFrame(cases, "items array<int>, n bigint")
    actual = df.select(take_first(col("items"), col("n"))).collect()
    assert [row[0] for row in actual] == [items[:n] for items, n in cases]


def test_render_template_inserts_values_verbatim_and_propagates_null(spark):
    assert evaluate(spark, ["{text} %s", None], render_template("<{text}>")) == [
        "<{text} %s>",
        None,
    ]


def test_escape_html(spark):
    assert evaluate(spark, ["<b>&lt;"], escape_html(col("text"))) == [
        "&lt;b&gt;&amp;lt;"
    ]


@few_examples
@given(st.lists(st.binary(), min_size=1))
def test_crc32_contributions_xor_to_full_checksum(spark, parts):
    rows = [
        (zlib.crc32(part), len(b"".join(parts[i + 1 :])))
        for i, part in enumerate(parts)
    ]
    result_df = spark.createDataFrame(rows, "crc long, after long").select(
        crc32_contribution("crc", "after")
    )
    assert reduce(xor, (row[0] for row in result_df.collect())) == zlib.crc32(
        b"".join(parts)
    )


def test_crc32_contribution_handles_terabyte_offsets(spark):
    """The CRC-32 polynomial is primitive, so shifts repeat every 2**32 - 1 bytes."""
    df = spark.createDataFrame([(12345, (2**32 - 1) * 30_000)], "crc long, after long")
    assert df.select(crc32_contribution("crc", "after")).first()[0] == 12345


@few_examples
@given(
    st.lists(st.lists(st.text() | st.integers() | st.none()), min_size=10),
    st.booleans(),
)
def test_parse_string_array_preserves_strings_and_nulls_other_types(
    spark, arrays, ensure_ascii
):
    texts = [json.dumps(array, ensure_ascii=ensure_ascii) for array in arrays]
    expected = [
        [item if isinstance(item, str) else None for item in array] for array in arrays
    ]
    assert evaluate(spark, texts, parse_string_array(col("text"))) == expected


def test_pathological_json_does_not_fail_task(spark):
    # Synthetic inputs that are deliberately malformed or extreme.
    texts = [json.dumps([chr(0xD83D)]), "[" * 200_000, f"[{'9' * 9000}]"]
    actual = evaluate(spark, texts, parse_string_array(col("text")))
    assert actual == [["\N{REPLACEMENT CHARACTER}"], None, [None]]


def test_json_syntax_is_validated_at_any_nesting_depth(spark):
    def nest(inner):
        return '["[a", ' + '[{"k": ' * 20_000 + inner + "}]" * 20_000 + "]"

    texts = [nest('"]\\""'), nest("1,"), nest("[1}"), nest("1") + "]"]
    assert evaluate(spark, texts, parse_string_array(col("text"))) == [
        ["[a", None],
        None,
        None,
        None,
    ]


def test_parse_arguments_handles_int64_overflow(spark):
    arg_types = {"exact": INTEGER, "any": ANY_INTEGER, "limit": LIMIT, "x": NUMBER}
    for name, overflow_result in zip(
        arg_types, [None, (None,), (-LONG_MAX,), (-float("inf"),)]
    ):
        texts = [
            f'{{"{name}": {number}}}' for number in ("-" + "9" * 9000, LONG_MAX - 1023)
        ]
        parsed = parse_arguments(col("text"), {name: Argument(arg_types[name])})[
            "arguments"
        ]
        assert evaluate(spark, texts, parsed) == [overflow_result, (LONG_MAX - 1023,)]
