"""Keyed inserts and numbering, checked against brute-force Python on small hand-made rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martkit.operators.keys import assign_ids, insert_if_absent, number_within_groups


def _brute_numbers(rows):
    """Expected numbering: per group, rows sorted by the other columns, NULLs first."""
    def key(r):
        return tuple((v is not None, v) for v in r[1:])

    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, members in groups.items():
        for i, r in enumerate(sorted(members, key=key), start=1):
            out.append(tuple(r) + (i,))
    return sorted(out, key=lambda t: (t[0], t[-1]))


def test_numbering_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(600):
        day = rnd.choice([1, 2, 2, 2, 3])  # one group holds most rows
        rows.append((day, rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b"]), rnd.choice([0.5, None])))
    rows += [(2, 1, "a", 0.5)] * 50  # many identical rows
    df = spark.createDataFrame(rows, "g int, a int, b string, c double").repartition(5)
    got = number_within_groups(df, "g", ["a", "b", "c"], "n", num_partitions=7).collect()
    got = sorted((tuple(r) for r in got), key=lambda t: (t[0], t[-1]))
    assert got == _brute_numbers(rows)


def test_numbering_continues_after_base(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], "g int, v string")
    start = spark.createDataFrame([(1, 10)], "g int, base bigint")
    got = sorted(tuple(r) for r in number_within_groups(df, "g", ["v"], "n", start=start).collect())
    assert got == [(1, "x", 11), (1, "y", 12), (2, "x", 1)]


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = [(d % 3, d % 5, str(d % 7)) for d in range(300)]
    df = spark.createDataFrame(rows, "g int, a int, b string")
    one = sorted(tuple(r) for r in number_within_groups(df, "g", ["a", "b"], "n", num_partitions=1).collect())
    many = sorted(tuple(r) for r in number_within_groups(df.repartition(9), "g", ["a", "b"], "n",
                                                         num_partitions=11).collect())
    assert one == many


def test_insert_if_absent_skips_existing_and_batch_duplicates(spark):
    target = spark.createDataFrame([("A", 1)], "k string, v int")
    cand = spark.createDataFrame([("A", 5), ("B", 3), ("B", 2), (None, 9), (None, 8)], "k string, v int")
    kept = insert_if_absent(cand, target, ["k"], winner_order=[F.col("v")])
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([("B", 2), (None, 8)], key=str)
    everyone = insert_if_absent(cand, target, ["k"], keep_batch_duplicates=True)
    assert everyone.count() == 4


def test_insert_if_absent_null_safe(spark):
    target = spark.createDataFrame([(1, None)], "p int, race string")
    cand = spark.createDataFrame([(1, None), (1, "x")], "p int, race string")
    assert [tuple(r) for r in insert_if_absent(cand, target, ["p", "race"], null_safe=True).collect()] == [(1, "x")]


def test_assign_ids_continue_after_maximum(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = sorted(tuple(r) for r in assign_ids(rows, "id", ["k"], start_after=40).collect())
    assert got == [("a", 41), ("b", 42), ("c", 43)]


def test_numbering_spreads_one_large_group_over_tasks(spark):
    # Made-up rows: one group holds almost everything.
    rows = [(1, i % 997, str(i)) for i in range(6000)] + [(2, i, "x") for i in range(30)]
    df = spark.createDataFrame(rows, "g int, a int, b string").repartition(6)
    numbered = number_within_groups(df, "g", ["a", "b"], "n", num_partitions=8)
    tasks = numbered.where(F.col("g") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    got = numbered.where(F.col("g") == 1).agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (6000, 6000, 1, 6000)


def test_numbering_expands_very_frequent_rows(spark):
    """One row with more copies than a task expands at once, beside single ones."""
    rows = spark.range(150_000).selectExpr("1 AS g", "5 AS x").unionByName(spark.createDataFrame([(1, 4), (1, 6), (2, 5)], "g int, x int"))
    got = number_within_groups(rows, "g", ["x"]).groupBy("g", "x").agg(F.min("seq"), F.max("seq"), F.count_distinct("seq"))
    assert sorted(map(tuple, got.collect())) == [(1, 4, 1, 1, 1), (1, 5, 2, 150_001, 150_000), (1, 6, 150_002, 150_002, 1), (2, 5, 1, 1, 1)]


def test_groups_that_fit_into_a_task_are_shuffled_once(spark):
    # Made-up rows in three groups; a second exchange or a checkpointed copy would move every row again.
    rows = spark.range(3000).selectExpr("cast(id % 3 AS int) AS g", "id AS x")
    numbered = number_within_groups(rows, "g", ["x"], "n")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Scan ExistingRDD" not in plan
    assert numbered.where("x DIV 3 + 1 != n").isEmpty() and numbered.count() == 3000


def test_large_and_small_groups_together(spark):
    # Made-up rows: a group with very many copies of one row is spread over tasks, the others are not.
    rows = [(1, i % 5, "a") for i in range(3000)] + [(g, i, None) for g in (2, 3, 4) for i in range(40)]
    copies = spark.range(70_000).selectExpr("cast(1 AS int) AS g", "cast(7 AS int) AS a", "'b' AS b")
    start = spark.createDataFrame([(1, 10), (3, 5)], "g int, base bigint")
    df = spark.createDataFrame(rows, "g int, a int, b string").unionByName(copies)
    numbered, totals = number_within_groups(df, "g", ["a", "b"], "n", start=start, num_partitions=4, with_totals=True)
    base = {1: 10, 3: 5}
    expected = [(*r[:-1], r[-1] + base.get(r[0], 0)) for r in _brute_numbers(rows + [(1, 7, "b")] * 70_000)]
    assert sorted(map(tuple, numbered.collect()), key=lambda t: (t[0], t[-1])) == expected
    assert sorted(map(tuple, totals.collect())) == [(1, 73_000), (2, 40), (3, 40), (4, 40)]


def test_rows_are_computed_once_for_numbering(spark):
    # Made-up rows in three groups; a pass that looks for ranges would compute every value a second time.
    computed = spark.sparkContext.accumulator(0)

    def count(x):
        computed.add(1)
        return x

    rows = spark.range(300).select(F.expr("cast(id % 3 AS int) AS g"), F.udf(count, "bigint")("id").alias("x"))
    got = number_within_groups(rows, "g", ["x"], "n").collect()
    assert computed.value == 300 and all(r["n"] == r["x"] // 3 + 1 for r in got)


def test_numbering_of_groups_far_apart(spark):
    # Made-up groups, one of them null, that no list of neighbouring numbers holds.
    rows = [(g, v) for g in (None, -5, 7, 2_000_000_000) for v in ("b", "a", None)]
    got = number_within_groups(spark.createDataFrame(rows, "g int, v string"), "g", ["v"], "n").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((g, v, n) for g, _ in rows[::3] for n, v in enumerate((None, "a", "b"), 1)), key=str)
