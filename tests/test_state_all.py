"""The one-pass, all-table state jobs equal the per-table definitions on the odd tables."""

import os

import pytest

from docweave.operators.state import net_effects, net_effects_all, table_counts, table_counts_all
from docweave.schema import EXPORTED, TABLES
from docweave.sources.tables import load_feed, load_table, load_tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")


def union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_one_pass_equals_per_table(spark, odd):
    exports, feed = load_tables(spark, odd), load_feed(spark, odd)

    def export(n):
        return load_table(spark, odd, n) if n in EXPORTED else None

    per_effects = union([net_effects(export(n), feed, n) for n in TABLES])
    per_counts = union([table_counts(export(n), feed, n) for n in TABLES])
    for a, b in [(per_effects, net_effects_all(exports, feed)), (per_counts, table_counts_all(exports, feed))]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
