"""Connected components on graphs whose answer is known by construction."""

from clearwing.operators.components import connected_components


def _labels(spark, edges, kind="long"):
    df = spark.createDataFrame(edges, f"a {kind}, b {kind}")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    order = [(i * 37) % 501 for i in range(501)]
    got = _labels(spark, list(zip(order, order[1:])))
    assert got == dict.fromkeys(range(501), 0)


def test_separate_groups_repeats_self_links_and_nulls(spark):
    got = _labels(spark, [(5, 3), (3, 5), (3, 3), (9, 8), (None, 1), (7, 7), (5, 4)])
    assert got == {3: 3, 4: 3, 5: 3, 8: 8, 9: 8}


def test_no_edges(spark):
    assert _labels(spark, [], "string") == {}
