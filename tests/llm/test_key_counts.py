from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import key_counts
from tests.llm.corpora import assert_rows, table


@pytest.mark.parametrize("blocks, fan_in", [(1, 1024), (20, 1024), (20, 5), (20, 3)])
def test_blocks_receive_global_key_counts_at_any_tree_depth(
    spark, monkeypatch, blocks, fan_in
):
    monkeypatch.setattr(key_counts, "FAN_IN", fan_in)
    keys = Random(0).choices(range(2000), k=2000) + [7] * 1000

    def get_keys(block):
        return block["key"].to_numpy().view(np.uint64)

    def attach_counts(block, lookup_counts):
        return pa.table({"id": block["id"], "total": lookup_counts(get_keys(block))})

    df = table(spark, enumerate(keys), "id bigint, key bigint").select("id", "key")
    result_df = key_counts.map_with_counts(
        df, blocks, get_keys, attach_counts, "id bigint, total bigint"
    )
    assert_rows(result_df, list(enumerate(map(Counter(keys).get, keys))))
