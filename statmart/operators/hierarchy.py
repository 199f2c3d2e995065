"""Operators on parent-child hierarchies whose totals are stored as rows of the same table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ANCESTORS_SQL = """
WITH RECURSIVE climb(member, ancestor, above, visited) AS (
    SELECT code, code, parent, array(code) FROM {edges}
    UNION ALL
    SELECT climb.member, step.code, step.parent, concat(climb.visited, array(step.code))
    FROM climb JOIN {edges} AS step ON step.code = climb.above
    WHERE NOT array_contains(climb.visited, step.code)
)
SELECT member, ancestor FROM climb
"""


def get_ancestors(tree: DataFrame, code_col: str, parent_col: str) -> DataFrame:
    """Build a closure table pairing each `member` of a tree with itself and with every `ancestor`.

    Traversal stops before a parent that is null, missing from the tree or already visited, so it never
    skips over missing nodes and terminates on cycles.
    """
    edges = tree.select(
        F.col(code_col).alias("code"), F.col(parent_col).alias("parent")
    )
    return tree.sparkSession.sql(_ANCESTORS_SQL, edges=edges)


def reconcile_totals(
    df: DataFrame, node_key: Column, parent_key: Column, measure: str
) -> DataFrame:
    """Compare each published total with the sum of its children.

    `node_key` and `parent_key` are structs with the same schema that identify the row as a total and the
    total it rolls up to; either is null where it does not apply. The result has the key's fields,
    `child_rows`, `child_sum`, `published` and `difference` for each total with children.

    Every row is grouped under both keys in a single aggregation. This needs one scan and no self-join,
    and key fields are matched null-safely.
    """
    key_roles = F.array(
        F.struct(node_key.alias("key"), F.lit(False).alias("is_child")),
        F.struct(parent_key.alias("key"), F.lit(True).alias("is_child")),
    )
    exploded = df.select(F.inline(key_roles), measure).filter(F.col("key").isNotNull())
    key_fields = exploded.schema["key"].dataType.names
    is_child = F.col("is_child")
    value = F.col(measure)
    totals = (
        exploded.select("key.*", is_child, value)
        .groupBy(*key_fields)
        .agg(
            F.count_if(is_child).alias("child_rows"),
            F.sum(F.when(is_child, value)).alias("child_sum"),
            F.sum(F.when(~is_child, value)).alias("published"),
        )
    )
    parent_totals = totals.filter(F.col("child_rows") > 0)
    return parent_totals.withColumn(
        "difference", F.col("published") - F.col("child_sum")
    )
