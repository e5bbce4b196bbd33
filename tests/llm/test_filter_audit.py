import os
import re
from itertools import permutations

import duckdb
from pyspark.sql import functions as F

from corpora import WORD, frame, prose
from tessera.llm import filter_audit


def test_intervals_cover_the_orders_that_remove_at_a_step():
    ends = filter_audit.interval_ends(4)
    for fails in range(16):
        for step in range(1, 5):
            removing = [fails >> order[step - 1] & 1 and not any(fails >> f & 1 for f in order[: step - 1]) for order in permutations(range(4))]
            change = [sum(sign for f, s, r, sign in ends if (f, s, r) == (fails, step, rank)) for rank in range(24)]
            assert [sum(change[: rank + 1]) for rank in range(24)] == removing


def test_failures_of_odd_texts(spark):
    long = prose(1, 150, 5000).replace("\n", " ")
    rows = [(1, None), (2, ""), (3, long), (2, long), (2, long), (None, long), (5, "ABC " * 200), (6, "x # y")]
    got = {(r.doc_id, *[r[c] for c in "ABCDE"]) for r in filter_audit.text_failures(frame(spark, rows)).collect()}
    few = 100 * len(set(WORD.findall(long))) < 80 * 150
    assert got == {(1, True, False, False, False, False), (2, True, False, False, False, True), (3, False, few, False, False, True),
                   (2, False, few, False, False, False), (None, False, few, False, False, False), (5, False, True, True, False, False),
                   (6, True, False, False, True, False)}


def test_audit_equals_running_every_order(spark):
    rows = [(k % 3 and "p" or None, bool(k & 1), None if k % 5 == 0 else bool(k & 2), k % 7 == 0) for k in range(60)]
    docs = spark.createDataFrame(rows, "part string, x boolean, y boolean, removed boolean")
    got = filter_audit.audit_filters(docs, {c: F.col(n) for c, n in zip("XYZ", ("x", "y", "removed"))}, F.col("part"), {"odd": F.col("x")}).collect()
    assert len(got) == 2 * 6 * 3
    for r in got:
        mine = [dict(zip("XYZ", row[1:])) for row in rows if (row[0] or "") == r.part]
        letter, before = r.filter_order[r.step - 1], r.filter_order[: r.step - 1]
        left = [m for m in mine if not any(m[c] for c in before)]
        removed = [m for m in left if m[letter]]
        assert (r.kept, r.removed, r.odd) == (len(left) - len(removed), len(removed), sum(m["X"] for m in removed))
        assert r.redundant == sum(bool(m[letter]) for m in mine) - len(removed)
        assert r.unique_fails == sum(bool(m[letter]) and sum(map(bool, m.values())) == 1 for m in mine)
        assert r.shapley == sum(o.removed for o in got if o.part == r.part and o.filter_order[o.step - 1] == letter)


def test_tables_match_sql(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_dir, scale)
        db = duckdb.connect()
        for name in ("documents", "labels"):
            db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        got = filter_audit.run_filter_audit(spark, folder)
        want = db.sql(filter_audit.FILTER_AUDIT_SQL)
        assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_empty_table(spark):
    docs = filter_audit.text_failures(frame(spark, []))
    assert filter_audit.audit_filters(docs, {c: F.col(c) for c in "ABCDE"}, F.lit("all"), {}).collect() == []
