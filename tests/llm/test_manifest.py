"""Merkle manifest against a plain tree built in Python. Rows are made up unless they are of a test table."""

import hashlib

from pyspark.sql import functions as F

from tidewell.llm import jobs
from tidewell.llm.manifest import build_manifest, folded, hashed_fields, prove


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root, and for every leaf its place and siblings level by level."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for n, run in enumerate(runs):
            for place in range(len(run)):
                for leaf in below[8 * n + place]:
                    proofs[leaf].append((place, run[:place] + run[place + 1:]))
        below = [sum(below[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(leaves: list[tuple[str | None, int, str]]) -> dict[int, tuple[str, str, list[tuple[int, list[str]]]]]:
    """Subroot, root and proof by key, from unique ``(group, key, leaf)``."""
    groups = sorted({g for g, _, _ in leaves}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        own = sorted((key, leaf) for g, key, leaf in leaves if g == group)
        trees.append((own, *plain_tree([leaf for _, leaf in own])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return {key: (subroot, root, proof + upper) for (own, subroot, proofs), upper in zip(trees, above)
            for (key, _), proof in zip(own, proofs)}


def test_documents_pass_unless_their_text_changed(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    received = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    rows = docs.withColumn("received", received).withColumn("leaf", F.lit("clash"))
    leaves = {r.doc_id: leaf_of(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs.collect()}
    known = plain_manifest([(r.lang, r.doc_id, leaves[r.doc_id]) for r in docs.collect()])
    same = {r.doc_id: r.text == r.received for r in rows.collect()}
    found = jobs.verified_documents(rows).collect()
    assert len(found) == len(leaves)
    for r in found:
        subroot, root, proof = known[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaves[r.doc_id], subroot, root)
        assert r.proof_sha256 == sha("".join("".join(siblings) for _, siblings in proof))
        assert r.verified == (r.folded_root == root) == same[r.doc_id]


def test_proofs_of_a_few_rows_of_large_groups(spark):
    rows = [(i, "big" if i % 50 else f"g{i % 7}", "x" * (i % 5)) for i in range(3000)]
    known = plain_manifest([(g, i, leaf_of(i, t)) for i, g, t in rows])
    table = spark.createDataFrame(rows, "place long, size string, digest string").repartition(7)
    manifest = build_manifest(table, hashed_fields([F.col("place"), F.col("digest")]), F.col("size"), [F.col("place")])
    found = prove(manifest, F.col("row.place") % 97 == 3).withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.row.place for r in found) == list(range(3, 3000, 97))
    for r in found:
        subroot, root, proof = known[r.row.place]
        assert (r.subroot, r.root, r.again) == (subroot, root, root)
        assert [(s.place, s.siblings) for s in r.proof] == [(place, "".join(siblings)) for place, siblings in proof]


def test_small_and_odd_tables(spark):
    def proofs(rows):
        table = spark.createDataFrame(rows, "id long, lang string")
        return prove(build_manifest(table, hashed_fields([F.col("id"), F.col("lang")]), F.col("lang"), [F.col("id")])).collect()

    assert proofs([]) == []
    (only,) = proofs([(None, None)])
    assert only.leaf == only.subroot == only.root == sha("--") and only.proof == []
    repeated = proofs([(None, "a"), (1, "a"), (1, "a"), (2, None)])
    assert len(repeated) == 4 and len({r.root for r in repeated}) == 1
    first, second = [leaf_of(None, "a"), leaf_of(1, "a")]
    assert {r.subroot for r in repeated} == {leaf_of(2, None), sha(first + second + second)}
