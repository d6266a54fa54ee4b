from random import Random

from tallyloom.llm.components import find_connected_components
from tests.llm.corpora import assert_rows, table


def test_converges_on_long_shuffled_path(spark):
    nodes = Random(0).sample(range(300), 300)
    edges_df = table(spark, zip(nodes, nodes[1:]), "a bigint, b bigint")
    assert_rows(
        find_connected_components(edges_df), [(node, 0) for node in range(1, 300)]
    )
