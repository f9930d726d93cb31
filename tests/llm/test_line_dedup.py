from collections import defaultdict

import pytest

from lodgeflow.llm import line_dedup
from tests.llm.rows import docs, odd_texts, prose

WHITE = " \t\n\v\f\r"


def expected(texts, least_docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    gone = lambda k, x: len(key(x)) >= 40 and len(holders[key(x)]) >= least_docs and max(holders[key(x)]) != k
    return ["\n".join(x for x in (t or "").split("\n") if not gone(k, x)) for k, t in enumerate(texts)]


@pytest.mark.parametrize("batches, runs_per_level", [(1, 4), (5, 2), (7, 3)])
def test_kept_lines_match_brute_force(spark, batches, runs_per_level):
    notice, rare = "All rights reserved by the made-up publisher É", "This long line is in only four of the documents"
    texts = [*odd_texts(), *(f"{prose(10, k)}\n  {notice.upper() if k % 3 == 0 and k else notice}\t\n{notice}\nshort" for k in range(9)),
             *(f"{rare}\n{prose(5, k)}" for k in range(4)), "x" * 39, *["y" * 39] * 6, *["z" * 40 + "\r\n"] * 6]
    texts = [t.replace("É", "é") if t and i == 12 else t for i, t in enumerate(texts)]
    frame = docs(spark, texts)
    result = line_dedup.drop_shared_lines(frame, batches=batches, runs_per_level=runs_per_level)
    rows = {r["doc_id"]: r for r in result.collect()}
    kept = expected(texts, 5)
    assert [rows[k]["text"] for k in range(len(texts))] == kept
    assert [rows[k]["n_lines"] for k in range(len(texts))] == [len((t or "").split("\n")) for t in texts]
    assert all(rows[k]["kept"] == "x" for k in rows) and sum(r["n_dropped"] for r in rows.values()) > 15


def test_full_levels_are_merged_and_known_lines_left_out(spark):
    runs = line_dedup.LineRuns(spark, least_docs=2, runs_per_level=2)
    for first in (10, 20, 30, 0):
        runs.add(spark.createDataFrame([(first + k, 1, 1) for k in range(3)] + [(first, 2, first)], "id long, hi long, lo long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert [tuple(r) for r in runs.common().collect()] == [(1, 1, 9, 32)]  # the last batch's ids were smaller: not added
    runs.add(spark.createDataFrame([(40, 3, 3)], "id long, hi long, lo long"))
    assert "Exchange" not in runs.merged([0, 1, runs.n_runs - 1])._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, runs.merged([0, 1]).collect())) == [(1, 1, 6, 22), (2, 10, 1, 10), (2, 20, 1, 20)]
    assert [tuple(r) for r in runs.close().collect()] == [(1, 1, 9, 32)]


def test_empty_table(spark):
    assert line_dedup.drop_shared_lines(docs(spark, ["a"]).limit(0)).count() == 0
