"""Verdicts and audit-log queries against DuckDB reference SQL, plus worked cases."""

import pytest

from lodgeflow.operators import verdicts
from lodgeflow.plans import audit as jobs


def test_admin_only_from_first_group_claim(spark):
    # made-up identities for the test
    rows = [("a@x.test", [("groups", ["lodging-admins"])]),
            ("b@x.test", [("roles", ["lodging-admins"]), ("groups", ["staff"]),
                          ("idp_groups", ["lodging-admins"])]),
            ("c@x.test", [("idp_groups", ["Lodging-Admins"])]),
            ("d@x.test", None), ("e@x.test", [])]
    df = spark.createDataFrame(rows, "email string, claims array<struct<typ:string,val:array<string>>>")
    got = {r.email: r.is_admin for r in verdicts.actor_roles(df).collect()}
    assert got == {"a@x.test": True, "b@x.test": False, "c@x.test": False, "d@x.test": False,
                   "e@x.test": False}


def test_audit_history_rejects_unknown_type(spark, sf_small):
    req = spark.createDataFrame([("Guest", "1")], "entity_type string, entity_id string")
    with pytest.raises(Exception, match="unknown entity type"):
        jobs.audit_history(spark, sf_small, entities=req).collect()


def test_position_in_group_splits_ranges(spark):
    from lodgeflow.operators.ordering import position_in_group
    df = spark.createDataFrame([("a", s) for s in range(0, 50, 3)] + [("b", 7), ("b", 1)],
                               "g string, seq long")
    got = position_in_group(df, ["g"], "seq", "pos", range_width=4).collect()
    want = {}
    for g in ("a", "b"):
        seqs = sorted(r.seq for r in got if r.g == g)
        want.update({(g, s): i + 1 for i, s in enumerate(seqs)})
    assert {(r.g, r.seq): r.pos for r in got} == want


def test_previous_in_group_matches_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from lodgeflow.operators.ordering import previous_in_group
    df = spark.range(400).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 400).alias("o"),
                                 F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id")).alias("v"))
    w = Window.partitionBy("g").orderBy("o")
    want = df.withColumn("p", F.lag("v").over(w)).withColumn(
        "q", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    got = previous_in_group(df, ["g"], ["o"], "v", "p", range_width=16)
    got = previous_in_group(got, ["g"], ["o"], "v", "q", range_width=16, ignore_nulls=True)
    assert sorted(got.select("g", "o", "p", "q").collect()) == sorted(want.select("g", "o", "p", "q").collect())
