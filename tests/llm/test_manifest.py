"""The Merkle manifest against a plain tree."""

import hashlib

import pytest

from pricelens.llm.manifest import row_proofs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root over digests, and for each its siblings (left, right) on the way up."""
    paths, nodes = [[] for _ in leaves], [([k], d) for k, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for run in runs:
            for at, (below, _) in enumerate(run):
                for k in below:
                    paths[k].append(("".join(d for _, d in run[:at]), "".join(d for _, d in run[at + 1:])))
        nodes = [(sum((below for below, _ in run), []), digest("".join(d for _, d in run))) for run in runs]
    return nodes[0][1], paths


# One group larger than 64 and 8, one of exactly 8, lone leaves and a null group.
GROUPS = {None: 1, "": 3, "aa": 73, "b": 8, "é": 1}


def test_proofs_match_a_plain_tree(spark):
    rows = [(k * 10 + g, name, None if k % 5 == 0 else f"Text é{k}" * (k % 3)) for g, (name, size) in enumerate(GROUPS.items())
            for k in range(size)]
    table = [(*r, "altered" if r[0] % 3 == 0 else r[2], -1) for r in rows]
    docs = spark.createDataFrame(table, "doc_id long, lang string, text string, arrived string, root int").repartition(5)
    got = {(r["doc_id"], r["leaf"]): r for r in
           row_proofs(docs, ["doc_id", "lang", "text"], "lang", received={"text": "arrived"}).collect()}
    assert len(got) == len(rows)
    trees = {name: tree([leaf(r) for r in sorted(x for x in rows if x[1] == name)]) for name in GROUPS}
    root, upper = tree([trees[name][0] for name in GROUPS])
    for g, name in enumerate(GROUPS):
        for k, row in enumerate(sorted(r for r in rows if r[1] == name)):
            path, folded = trees[name][1][k] + upper[g], leaf((*row[:2], "altered" if row[0] % 3 == 0 else row[2]))
            for left, right in path:
                folded = digest(left + folded + right)
            r = got[row[0], leaf(row)]
            assert (r["subroot"], r["root"], r["folded_root"]) == (trees[name][0], root, folded)
            assert r["proof_sha256"] == digest("".join(a + b for a, b in path)) and r["verified"] == (row[0] % 3 != 0)


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(1, "a", "x")] * 20 + [(None, "a", "x"), (1, "a", "y")]])
def test_empty_repeated_and_null_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = row_proofs(docs, ["doc_id", "text"], "lang").collect()
    assert len(got) == len(rows) and all(r["verified"] for r in got)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf((r[0], r[2]))))
    assert {r["root"] for r in got} == ({tree([leaf((r[0], r[2])) for r in ordered])[0]} if rows else set())
