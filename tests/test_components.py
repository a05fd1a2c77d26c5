"""Connected components against a plain search, and their end test."""

from precinct.operators.components import _state, connected_components


def smallest_reached(links):
    """The smallest node that each node reaches."""
    low = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            best = min(low[a], low[b])
            changed |= low[a] != best or low[b] != best
            low[a] = low[b] = best
    return low


def test_components_of_chain_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] \
        + [(7, 7), (300, 200), (300, 200), (-5, 200)]
    want = smallest_reached(links)
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: c for n, c in want.items() if n != c}


def test_state_of_many_links(spark):
    links = spark.range(1 << 25).selectExpr("id + 1 as a", "id as b")
    moved = links.selectExpr("a", "if(b = 7, 6, b) as b")
    assert _state(links)[0] == 1 << 25
    assert _state(links) == _state(links.repartition(3)) != _state(moved)
