"""Jobs over the management hierarchy of the loaded target."""

from __future__ import annotations

from tablewash.operators import hierarchy
from tablewash.tables import materialize, read_table


def _graph(spark, data_dir):
    """The manager graph, computed once: every traversal round reads it."""
    return materialize(hierarchy.manager_graph(read_table(spark, data_dir, "employees_loaded")))


def manager_chain_depth(spark, data_dir):
    return hierarchy.chain_to_root(_graph(spark, data_dir))


def manager_cycles(spark, data_dir):
    return hierarchy.cycles(_graph(spark, data_dir))


def reporting_tree_size(spark, data_dir):
    return hierarchy.reporting_tree_sizes(_graph(spark, data_dir))


def manager_span_by_level(spark, data_dir):
    return hierarchy.span_by_level(_graph(spark, data_dir))
