"""The manifest against a tree that is built and read level by level."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from civicflow.llm.merkle import folded, manifest, proof_digest, row_digest

SCHEMA = "doc_id long, source string, leaf string, path string, tree int"


def digest(*values: str) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and each leaf's siblings, leaf to root."""
    row, members, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(row) > 1:
        runs = [range(i, min(i + 3, len(row))) for i in range(0, len(row), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += [row[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        row = [digest(*[row[i] for i in run]) for run in runs]
    return row[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    order = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])
    rows, sources, out = sorted(rows, key=order), {}, []
    for r in rows:
        sources.setdefault(r[1], []).append(r)
    subs = {s: tree([r[2] for r in of]) for s, of in sources.items()}
    root, tops = tree([sub for sub, _ in subs.values()])
    for (s, of), top in zip(sources.items(), tops):
        out += [(r[0], s, subs[s][0], root, digest(*proof, *top)) for r, proof in zip(of, subs[s][1])]
    return out


def test_proofs_equal_those_of_a_whole_tree(spark):
    draw = random.Random(2)
    rows = [(draw.randrange(10 ** 9), s, digest(str(s), str(i)), "own", 1)
            for s, n in [("big", 7000), ("é", 2187), ("z", 2188), (None, 10), ("one", 1), ("", 3)] for i in range(n)]
    rows += [(None, "big", digest("x"), "own", 1), (5, "twice", digest("y"), "own", 1), (5, "twice", digest("y"), "own", 1),
             *[(i, f"s{i:04}", digest(str(i)), None, None) for i in range(2500)]]
    frame = spark.createDataFrame(draw.sample(rows, len(rows)), SCHEMA).repartition(7)
    proofs = manifest(frame)
    got = proofs.select("row.doc_id", "row.source", "subroot", "root", proof_digest(F.col("path")),
                        folded(F.col("row.leaf"), F.col("path")), folded(F.lit("0" * 64), F.col("path")), "row.path").collect()
    assert sorted(map(str, (tuple(r[:5]) for r in got))) == sorted(map(str, expected(rows)))
    assert all(r[5] == r[3] != r[6] and r[7] in ("own", None) for r in got)


def test_few_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = manifest(spark.createDataFrame([(1, None, "ab", None, None)], SCHEMA)).collect()
    assert (row["subroot"], row["root"], row["path"]) == ("ab", "ab", [])


def test_digest_keeps_values_apart(spark):
    (row,) = spark.range(1).select(row_digest(F.lit(7), F.lit(None).cast("string"), F.lit(""), F.lit("é\n"))).collect()
    assert row[0] == digest("1:7-0:3:é\n")
