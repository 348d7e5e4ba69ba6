"""Reference SQL (DuckDB dialect) for the jobs in ``other_tables``."""

CHECK_LINEITEM_KEY_SQL = """
SELECT 'primary_key' AS rule, 'l_orderkey,l_linenumber' AS column_name,
       count(*) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL OR n > 1) AS violations
FROM (SELECT l_orderkey, l_linenumber, count(*) AS n FROM lineitem GROUP BY 1, 2)
"""

DEDUPE_LINEITEM_BY_KEY_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount,
       l_tax, l_returnflag, l_linestatus, l_shipdate FROM (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY
    l_partkey ASC NULLS LAST, l_suppkey ASC NULLS LAST, l_quantity ASC NULLS LAST,
    l_extendedprice ASC NULLS LAST, l_discount ASC NULLS LAST, l_tax ASC NULLS LAST,
    l_returnflag ASC NULLS LAST, l_linestatus ASC NULLS LAST, l_shipdate ASC NULLS LAST) AS rn
  FROM lineitem) WHERE rn = 1
"""

CHECK_DOCUMENTS_TEXT_UNIQUE_SQL = """
SELECT 'unique' AS rule, 'text' AS column_name, count(*) FILTER (WHERE n > 1) AS violations
FROM (SELECT text, count(*) AS n FROM documents WHERE text IS NOT NULL GROUP BY text)
"""
