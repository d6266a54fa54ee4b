import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tallyloom.llm.merkle import (
    LEAF_FIELDS,
    TreeShape,
    build_merkle_manifest,
    concat_sibling_digests,
    verify_rows,
)
from tests.llm.brute_force import build_manifest, merkle_leaf
from tests.llm.corpora import assert_rows, prose, table
from tests.support import LARGE_TABLE_CONF, settings, shuffle_reads

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def documents(counts_by_lang):
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (7 * i % 1009 - 20, "web", lang, i, f"Text {i}")
        for i, lang in enumerate(languages)
    ]


def select_digests(df):
    return df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        concat_sibling_digests("proof"),
        "folded_root",
    )


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(3, 2)])
def test_boundary_sizes_match_brute_force_for_any_tree_shape(spark, shape):
    counts_by_lang = {
        None: 1,
        "": 2,
        "a": 7,
        "B": 8,
        "é": 9,
        "￿": 10,
        "😀": 64,
        "z": 65,
        "zz": 73,
    }
    rows = documents(counts_by_lang | {"hot": 513})
    result_df = build_merkle_manifest(table(spark, rows, SCHEMA), shape=shape)
    assert_rows(select_digests(result_df), build_manifest(rows, shape.arity))


def test_edge_case_rows_are_hashed_as_regular_leaves(spark):
    rows = [
        (None, None, None, None, None),
        (None, "-", None, 0, ""),
        (2**62 + 1, "", None, None, "-"),
        (1, "a", "en", 3, "1:é"),
        (1, "a", "en", 3, "1:é"),
        (1, "a", "en", 3, "other"),
        (2, "a", "en", -1, prose(200_000, 0)),
    ]
    assert_rows(
        select_digests(build_merkle_manifest(table(spark, rows, SCHEMA))),
        build_manifest(rows),
    )


def test_only_tampered_rows_fail_verification(spark):
    def tamper(row):
        return (*row[:4], None if row[3] == 4 else row[4] + "!" * (row[3] == 9))

    rows = documents({"de": 5, "en": 20})
    with_mirror_df = table(
        spark, [(*row, tamper(row)[4]) for row in rows], f"{SCHEMA}, mirror string"
    )
    result_df = build_merkle_manifest(
        with_mirror_df, presented=[*LEAF_FIELDS[:4], "mirror"], shape=TreeShape(8, 1)
    )
    assert_rows(select_digests(result_df), build_manifest(rows, presented=tamper))
    assert_rows(
        result_df.where("NOT verified").select("doc_id"), [(rows[4][0],), (rows[9][0],)]
    )


def test_stored_manifest_verifies_original_rows_and_rejects_forgeries(spark):
    rows = documents({"de": 3, "en": 12})
    manifest_df = build_merkle_manifest(table(spark, rows, SCHEMA)).select(
        "leaf", "proof", "root", "subroot"
    )
    entry = manifest_df.first()
    tampered_row = (*rows[1][:4], "altered")
    root_children = entry.proof[-1].replace("*", entry.subroot)
    # Forge two entries: one reuses another row's proof, the other has a proof that omits the leaf.
    forged_entries = [
        (merkle_leaf(tampered_row), proof, entry.root, "")
        for proof in (entry.proof, [root_children])
    ]
    manifest_df = manifest_df.union(
        spark.createDataFrame(forged_entries, manifest_df.schema)
    )
    result_df = verify_rows(
        table(spark, [rows[0], rows[0], tampered_row], SCHEMA), manifest_df, entry.root
    )
    assert_rows(
        result_df.drop("leaf"), [(rows[0][0], True)] * 2 + [(tampered_row[0], False)]
    )


def test_empty_and_single_row_tables(spark):
    assert_rows(build_merkle_manifest(table(spark, [], SCHEMA)), [])
    [row] = documents({"en": 1})
    leaf = merkle_leaf(row)
    expected = row[0], 0, leaf, leaf, leaf, [], leaf, True
    assert_rows(build_merkle_manifest(table(spark, [row], SCHEMA)), [expected])


def test_duplicate_rows_do_not_cause_shuffle_skew(spark):
    df = table(spark, documents({"en": 1}) * 8000, SCHEMA)
    with settings(spark, LARGE_TABLE_CONF), shuffle_reads(spark) as stages:
        result_df = build_merkle_manifest(df, shape=TreeShape(8, 2))
        assert result_df.agg(count_if("verified"), F.max("position")).first() == (
            8000,
            7999,
        )
    assert max(max(reads, default=0) for reads in stages) < 8000 / 3
