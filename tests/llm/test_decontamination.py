import pytest

from tallyloom.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.brute_force import rank_by_containment
from tests.llm.corpora import assert_rows, edited, prose, uses_python_udf, table

ITEM_SCHEMA = "item_id bigint, text string"
SIZES = [3, 5, 6, 14, 20, 21, 37, 60, 150]
ITEMS = [
    *((size, prose(size, size)) for size in SIZES),
    (0, None),
    (1, "?!"),
    (2, prose(14, 14)),
]


def corpus():
    texts = [None, "", " ", prose(3, 3), prose(40_000, 0) + " " + prose(14, 14)]
    for size in SIZES:
        item, prefix, suffix = (
            prose(size, size),
            prose(80, 1000 + size),
            prose(50, 2000 + size),
        )
        variants = [item, item.upper().replace(" ", " \n"), item[: len(item) // 2]]
        variants += [edited(item, 1 + seed % 3, seed) for seed in range(12)]
        texts += [prefix, *(f"{prefix} {variant} {suffix}" for variant in variants)]
    texts.append(" ".join(text or "" for _, text in ITEMS))
    return [*enumerate(texts), (3, texts[3]), (3, "clean"), (None, texts[-1])]


def check_against_brute_force(spark, threshold):
    items_df = table(spark, ITEMS + ITEMS[:4], ITEM_SCHEMA)
    result = find_benchmark_items(table(spark, corpus()), items_df, threshold=threshold)
    expected = [
        (i, rank_by_containment(text, ITEMS, 5, threshold)) for i, text in corpus()
    ]
    assert any(containment < 1 for _, matches in expected for _, containment in matches)
    assert_rows(result, [(i, bool(matches), matches) for i, matches in expected])
    assert not uses_python_udf(result)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_contained_items_match_brute_force(spark, threshold):
    check_against_brute_force(spark, threshold)


def test_handles_benchmark_too_large_to_broadcast(spark, no_broadcasts):
    check_against_brute_force(spark, 0.8)


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    docs_df = table(spark, corpus())
    clean_df = drop_contaminated(docs_df, table(spark, ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    expected = [
        row for row in corpus() if not rank_by_containment(row[1], ITEMS, 5, 0.8)
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected)


def test_empty_tables(spark):
    assert_rows(
        find_benchmark_items(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)), []
    )
    empty_items_df = table(spark, [], ITEM_SCHEMA)
    assert_rows(
        find_benchmark_items(table(spark, [(1, "a b")]), empty_items_df),
        [(1, False, [])],
    )
