"""Referral chains against a brute-force walk, on a made-up graph with a cycle."""

from tests.tables import ts, user, write_tables
from unitecon import jobs
from unitecon.operators import graph
from unitecon.sources.workspace import materialize


def _graph_tables():
    # Made-up referral graph: 1 <- 2 <- 3 <- 4, 1 <- 5; 10 <- 11 <- 10 is a cycle, 12 -> 11 leads into it,
    # and 14 -> 13 -> 12 follow it.
    edges = {2: 1, 3: 2, 4: 3, 5: 1, 10: 11, 11: 10, 12: 11, 13: 12, 14: 13, 20: 21}
    links, uses = [], []
    for n, (child, parent) in enumerate(edges.items()):
        links.append((100 + n, parent, ts("01-01"), None))
        uses.append((100 + n, ts("01-02"), "success", child))
    # A later success from another owner loses to the earlier one; odd rows are ignored.
    links += [(200, 4, ts("01-01"), None), (201, None, ts("01-01"), None), (202, 6, ts("01-01"), None)]
    uses += [(200, ts("01-05"), "success", 2), (201, ts("01-02"), "success", 30),
             (202, ts("01-02"), "Success", 31), (202, ts("01-02"), "success", 6)]
    return {
        "user_sources": [user(1, "seo"), user(1, "ads"), user(3, "ads"), user(11, "x"), user(21, None)],
        "referral_program": links,
        "referral_actions": uses,
    }, edges


def _walk(edges, u):
    seen, cur, depth = {u}, edges[u], 1
    while cur in edges:
        if cur in seen:
            return None, None
        seen.add(cur)
        cur, depth = edges[cur], depth + 1
    return cur, depth


def test_roots_and_trees_match_brute_force(spark):
    tables, edges = _graph_tables()
    folder = write_tables(spark, tables)
    roots = {r.user_id: r for r in jobs.referral_root_source(spark, folder).collect()}
    assert set(roots) == set(edges)
    sources = {1: "ads", 3: "ads", 11: "x", 21: "unknown"}
    for u, parent in edges.items():
        root, depth = _walk(edges, u)
        r = roots[u]
        assert (r.direct_referrer, r.root_user, r.depth) == (parent, root, depth)
        assert r.root_source == (sources.get(root) if root is not None else None)

    on_cycle = {10, 11}
    expected = {}
    for p in set(edges.values()) - on_cycle:
        below = {}
        for u in edges:
            cur, d = u, 0
            while cur in edges and d <= len(edges):
                cur, d = edges[cur], d + 1
                if cur == p:
                    below[u] = d
                    break
        expected[p] = (sum(1 for c in edges if edges[c] == p), len(below), max(below.values()))
    got = {r.user_id: (r.direct_referrals, r.total_referrals, r.max_depth)
           for r in jobs.referral_tree_size(spark, folder).collect()}
    assert got == expected and got[12] == (1, 2, 2)  # 12 is just below the cycle


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "_cut", lambda df: rounds.append(1) or materialize(df))
    chain = [(i, i - 1) for i in range(1, 61)] + [(100, 101), (101, 102), (102, 100), (103, 100)]
    chains = graph.resolve_chains(spark.createDataFrame(chain, "user_id long, parent long"))
    assert {r.user_id for r in chains.where("on_cycle").collect()} == {100, 101, 102}
    assert len(rounds) <= 10
    rounds.clear()
    sizes = {r.user_id: (r.total_referrals, r.max_depth) for r in graph.subtree_sizes(chains).collect()}
    assert sizes == {i: (60 - i, 60 - i) for i in range(60)}
    assert len(rounds) <= 8
