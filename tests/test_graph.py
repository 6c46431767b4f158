"""Connected components of long paths, stars and odd edges."""

from __future__ import annotations

from jobfeed.operators.graph import connected_components


def test_components_of_a_path_numbered_inwards_from_both_ends(spark):
    path = [i // 2 if i % 2 == 0 else 999 - i // 2 for i in range(1000)]
    edges = [*zip(path, path[1:]), *[(5000 + i, 6000) for i in range(50)], (7000, 7000), (None, 1), (1, 0)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1000)}, **{5000 + i: 5000 for i in range(50)}, 6000: 5000}
