"""Hierarchy traversal: reference SQL on the tables, and hand-built graphs."""

import os

import pytest

from tablewash.operators import hierarchy
from tablewash.plans import hierarchy as J, hierarchy_sql as S, target_reports
from tablewash.tables import materialize
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (J.manager_chain_depth, S.MANAGER_CHAIN_DEPTH_SQL),
    (J.manager_cycles, S.MANAGER_CYCLES_SQL),
    (J.reporting_tree_size, S.REPORTING_TREE_SIZE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _graph(spark, rows):
    df = spark.createDataFrame(rows, "employee_id int, manager_id int")
    return hierarchy.manager_graph(df)


# A long chain 1 <- 2 <- ... <- 40, a tail 50 -> 51 -> (cycle 52 -> 53 -> 54 -> 52),
# a self-managed 60 with a report 61, a manager id that is no employee (70 -> 999),
# and a repeated id whose smallest manager wins (80 -> 1, not 2).
ROWS = ([(1, None)] + [(i, i - 1) for i in range(2, 41)]
        + [(50, 51), (51, 52), (52, 53), (53, 54), (54, 52), (60, 60), (61, 60),
           (70, 999), (80, 2), (80, 1), (None, 1)])


def test_chain_depth_on_hand_built_graph(spark):
    got = {r.employee_id: (r.depth, r.top_manager_id)
           for r in hierarchy.chain_to_root(_graph(spark, ROWS)).collect()}
    assert got[1] == (0, 1)
    assert got[40] == (39, 1)
    assert got[80] == (1, 1)
    assert got[70] == (0, 70)
    for n in (50, 51, 52, 53, 54, 60, 61):
        assert got[n] == (None, None)


def test_cycles_on_hand_built_graph(spark):
    got = {r.employee_id: r.cycle_length for r in hierarchy.cycles(_graph(spark, ROWS)).collect()}
    assert got == {52: 3, 53: 3, 54: 3, 60: 1}


def test_tree_sizes_on_hand_built_graph(spark):
    got = {r.employee_id: (r.direct_reports, r.total_reports)
           for r in hierarchy.reporting_tree_sizes(_graph(spark, ROWS)).collect()}
    assert got[1] == (2, 40)      # 2..40 and 80
    assert got[39] == (1, 1)
    assert got[52] == (2, 4)      # direct: 51, 54; total: 53, 54, 51, 50
    assert got[51] == (1, 1)
    assert got[60] == (1, 1)      # itself excluded, 61 counted
    assert got[70] == (0, 0)


def _brute_force(edges):
    """Walk every chain step by step."""
    depth, top, on_cycle, reports = {}, {}, {}, {n: set() for n in edges}
    for start in edges:
        path, node = [start], edges[start]
        while node is not None and node not in path:
            path.append(node)
            node = edges[node]
        if node is None:
            depth[start], top[start] = len(path) - 1, path[-1]
        else:
            depth[start] = top[start] = None
            if node == start:
                on_cycle[start] = len(path)
        for anc in path[1:]:
            if anc != start:
                reports[anc].add(start)
    direct = {n: sum(1 for m, p in edges.items() if p == n and m != n) for n in edges}
    return depth, top, on_cycle, direct, {n: len(r) for n, r in reports.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_forest_with_cycles_matches_brute_force(spark, seed):
    import random
    rnd = random.Random(seed)
    n = 400
    edges = {}
    for i in range(n):
        r = rnd.random()
        if i == 0 or r < 0.05:
            edges[i] = None
        elif r < 0.08:
            edges[i] = i                     # manages themself
        elif r < 0.15:
            edges[i] = rnd.randrange(n)      # may point forward: cycles and long tails
        else:
            edges[i] = rnd.randrange(max(0, i - 3), i)   # long chains
    rows = [(i, m) for i, m in edges.items()]
    g = _graph(spark, rows)
    depth, top, on_cycle, direct, total = _brute_force(edges)
    got = {r.employee_id: (r.depth, r.top_manager_id) for r in hierarchy.chain_to_root(g).collect()}
    assert got == {i: (depth[i], top[i]) for i in edges}
    got = {r.employee_id: r.cycle_length for r in hierarchy.cycles(g).collect()}
    assert got == on_cycle
    got = {r.employee_id: (r.direct_reports, r.total_reports)
           for r in hierarchy.reporting_tree_sizes(g).collect()}
    assert got == {i: (direct[i], total[i]) for i in edges}


def test_span_by_level_on_hand_built_graph(spark):
    got = {r.depth: (r.employees, r.managers, r.direct_reports)
           for r in hierarchy.span_by_level(_graph(spark, ROWS)).collect()}
    assert got[0] == (2, 1, 2)          # 1 (reports 2 and 80) and 70
    assert got[1] == (2, 1, 1)          # 2 (reports 3) and 80
    assert got[39] == (1, 0, 0)         # 40
    assert got[None] == (7, 5, 6)       # 50..54, 60, 61 loop; managers 51..54 and 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_span_by_level_matches_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(J.manager_span_by_level(spark, data_dir), duck(data_dir),
                S.MANAGER_SPAN_BY_LEVEL_SQL)


@pytest.mark.parametrize("job", [
    target_reports.orphan_manager_refs,
    J.manager_chain_depth,
    J.manager_cycles,
    J.reporting_tree_size,
    J.manager_span_by_level,
], ids=lambda job: job.__name__)
def test_employees_are_never_broadcast(spark, monkeypatch, job):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(hierarchy, "materialize", noted)
    monkeypatch.setattr(J, "materialize", noted)
    noted(job(spark, os.path.join(data_root(), "sf0.01")))
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
