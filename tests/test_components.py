"""Connected components on made-up links."""

from tidewater.operators.components import components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {(r.node, r.root) for r in components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 130)}
