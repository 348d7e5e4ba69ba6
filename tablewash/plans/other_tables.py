"""The generic operators applied to tables other than the employee ones."""

from __future__ import annotations

from tablewash.operators import constraints, rows
from tablewash.tables import read_table

LINEITEM_KEY = ["l_orderkey", "l_linenumber"]


def check_lineitem_key(spark, data_dir):
    """Primary-key check of (l_orderkey, l_linenumber): repeated or NULL keys."""
    return constraints.check_primary_key(read_table(spark, data_dir, "lineitem"), LINEITEM_KEY)


def dedupe_lineitem_by_key(spark, data_dir):
    """One order line per key; the survivor is the smallest by the other columns."""
    return rows.dedupe(read_table(spark, data_dir, "lineitem"), LINEITEM_KEY)


def check_documents_text_unique(spark, data_dir):
    """Document texts held by more than one document, compared exactly."""
    return constraints.check_unique_text(read_table(spark, data_dir, "documents"), "text")
