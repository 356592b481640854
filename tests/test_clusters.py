"""Connected components: exact against a recursive SQL and against brute force on small graphs."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from legacyshift.operators.graph import component_sizes, connected_components, star_edges
from legacyshift.plans import clusters_sql, jobs
from tests.compare import assert_same_rows


def test_clusters_match_recursive_sql(spark, sf_tiny):
    assert_same_rows(jobs.vehicle_link_clusters(spark, sf_tiny), clusters_sql.VEHICLE_LINK_CLUSTERS_SQL, sf_tiny)


def _brute(n_nodes, links):
    parent = list(range(n_nodes))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    groups = {}
    for node, attr in links:
        groups.setdefault(attr, []).append(node)
    for members in groups.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for i in range(n_nodes):
        comps.setdefault(find(i), []).append(i)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=25).flatmap(
    lambda n: st.tuples(st.just(n), st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, 6)), max_size=30))))
def test_components_equal_brute_force(spark, case):
    n, links = case
    names = [f"N{i:03d}" for i in range(n)]
    nodes = spark.createDataFrame([(x,) for x in names], "node string")
    members = spark.createDataFrame([(names[a], f"a{b}") for a, b in links] or [(names[0], None)],
                                    "node string, attr string")
    edges = star_edges(members, "node", members["attr"], hot_rows=3)
    got = {r["node"]: (r["component"], r["size"])
           for r in component_sizes(connected_components(nodes, edges), hot_rows=3).collect()}
    want = {names[i]: (names[c], size) for i, (c, size) in _brute(n, links).items()}
    assert got == want
