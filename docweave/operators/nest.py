"""Nesting related rows into a root row as arrays of structs.

All shapes build the child arrays first (grouped by the foreign key) and
join second, with a left join from the root: a root without children
gets NULL, and children whose foreign key is NULL or dangling reach no
root.  Children with a NULL foreign key are removed before grouping so
they never form one oversized group.

Each aggregate is hash-partitioned on its foreign key; the first join
shuffles the root by its key, and later joins on the same root key reuse
that partitioning, so a view with k arrays costs one shuffle per child
table plus one for the root.  Spark's adaptive execution broadcasts a
side only after measuring it below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.arrays import array_aggr

FieldList = Sequence[str | Column]


def _cols(df: DataFrame, fields: FieldList) -> list[Column]:
    return [df[f] if isinstance(f, str) else f for f in fields]


def nested_arrays(child: DataFrame, fk: str, fields: FieldList, name: str,
                  order_key: Column | None = None) -> DataFrame:
    """Child rows grouped by ``fk`` into one array column ``name`` (columns ``_fk``, name)."""
    element = F.struct(*_cols(child, fields))
    return (
        child.where(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("_fk"))
        .agg(array_aggr(element, order_key).alias(name))
    )


def attach(root: DataFrame, arrays: DataFrame, name: str, root_key: str = "id") -> DataFrame:
    """Left-join a grouped array onto the root by key."""
    return root.join(arrays, root[root_key] == arrays["_fk"], "left").drop("_fk")


def nest_children(root: DataFrame, child: DataFrame, fk: str, fields: FieldList, name: str,
                  root_key: str = "id", order_key: Column | None = None) -> DataFrame:
    """One-to-many: ``name`` holds every child row with ``child.fk = root.root_key``."""
    return attach(root, nested_arrays(child, fk, fields, name, order_key), name, root_key)


def nest_with_lookup(root: DataFrame, child: DataFrame, lookup: DataFrame, on: tuple[str, str],
                     fk: str, fields: FieldList, name: str, root_key: str = "id") -> DataFrame:
    """Children enriched from a lookup table by a left join, then nested.

    ``on`` is (child column, lookup key).  A miss keeps the child with NULL
    lookup fields.  ``fields`` may reference lookup columns by Column.
    """
    child_col, lookup_key = on
    enriched = child.join(lookup, child[child_col] == lookup[lookup_key], "left")
    element = F.struct(*[child[f] if isinstance(f, str) else f for f in fields])
    arrays = (
        enriched.where(child[fk].isNotNull())
        .groupBy(child[fk].alias("_fk"))
        .agg(array_aggr(element).alias(name))
    )
    return attach(root, arrays, name, root_key)


def nest_through_bridge(root: DataFrame, bridge: DataFrame, far: DataFrame, on: tuple[str, str],
                        fk: str, fields: FieldList, name: str, root_key: str = "id") -> DataFrame:
    """Many-to-many: one element per bridge row, filled from the far table.

    The same far row linked twice appears twice; a dangling far key gives
    an element whose far fields are NULL.
    """
    return nest_with_lookup(root, bridge, far, on, fk, fields, name, root_key)


def nest_parent(root: DataFrame, parent: DataFrame, fk: str, fields: FieldList, name: str,
                parent_key: str = "id", as_struct: bool = False) -> DataFrame:
    """Many-to-one: embed the parent row as a one-element array, or as a struct; NULL without a match."""
    element = F.struct(*_cols(parent, fields))
    embedded = parent.select(parent[parent_key].alias("_pk"), (element if as_struct else F.array(element)).alias(name))
    return root.join(embedded, root[fk] == embedded["_pk"], "left").drop("_pk")


def nest_one_to_one(root: DataFrame, detail: DataFrame, detail_key: str, fields: FieldList, name: str,
                    root_key: str = "id") -> DataFrame:
    """The detail table shares the root's key: a one-element array or NULL.

    An element whose fields are all NULL is still an element.
    """
    return nest_children(root, detail, detail_key, fields, name, root_key)
