"""Long chains, long keyword lists and half-written steps are handled like any others."""

import os

import pytest
from tagpulse.operators.components import connected_components
from tagpulse.streaming import scores


def test_components_of_a_chain_with_its_smallest_nodes_at_the_ends(spark):
    order = [0, *range(2, 1000), 1]
    edges = spark.createDataFrame([*zip(order, order[1:]), (2000, 2001), (5, 5), (7, None)], "src INT, dst INT")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {node: 0 for node in order} | {2000: 2000, 2001: 2000}


@pytest.mark.parametrize("crash", [False, True])
def test_a_half_written_step_is_ranked_again(spark, tmp_path, crash):
    path, board = f"{tmp_path}/scores", f"{tmp_path}/board"

    def add(ends):
        rows = [(end, tag, score) for end in ends for tag, score in (("#a", end), ("#b", 1))]
        spark.createDataFrame(rows, "window_end BIGINT, tag STRING, score BIGINT").write.mode("append").parquet(path)

    add([2, 4])
    scores.rank_completed(spark, path, board, k=1)
    add([6, 8])
    scores.rank_completed(spark, path, board, k=1)
    if crash:
        os.remove(f"{board}/step-1/_SUCCESS")
    add([10])
    scores.rank_completed(spark, path, board, k=1)
    assert scores.rank_completed(spark, path, board, k=1).count() == 0
    assert sorted((r.window_end, r.tag, r.total) for r in scores.read_board(spark, board).collect()) == [
        (end, "#a", 2) for end in (2, 4, 6, 8, 10)
    ]
