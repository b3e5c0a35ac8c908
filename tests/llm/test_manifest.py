"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from spendlake.llm.manifest import documents_manifest

# "place", "nodes" and "digest" clash with columns that the manifest makes on the way.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, received string, place int, nodes int, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def build(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and each one's siblings (before, after) from the lowest level up."""
    steps: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                pair = "".join(nodes[run.start : j]), "".join(nodes[j + 1 : run.stop])
                for i in below[j]:
                    steps[i].append(pair)
        below = [[i for j in run for i in below[j]] for run in runs]
        nodes = [digest("".join(nodes[run.start : run.stop])) for run in runs]
    return nodes[0], steps


def test_manifest_equals_plain_tree(spark):
    """Sources of one to 600 documents, more than sixteen of them, null and '' among them."""
    sizes = {None: 17, "": 1, "big": 600, "ünï": 33, **{f"s{i}": i for i in range(1, 19)}}
    docs = {}
    for source, size in sizes.items():
        docs[source] = []
        for _ in range(size):
            i = sum(map(len, docs.values()))
            text = [None, "", "Some TEXT\n", "é" * 30_000 if i == 8 else "plain"][i % 4]
            docs[source].append((7 * i, text, None if i % 3 else "en", source, None if i % 5 else i, text if i % 6 else "Tampered", 1, 2, "x"))
    rows = [r for group in docs.values() for r in group]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = {r.doc_id: r for r in documents_manifest(table, "received").collect()}
    assert len(found) == len(rows)

    names = sorted(docs, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: build([leaf(r[0], s, r[2], r[4], r[1]) for r in docs[s]]) for s in names}
    root, tops = build([trees[s][0] for s in names])
    for source, top in zip(names, tops):
        for r, own in zip(docs[source], trees[source][1]):
            steps = own + top
            folded = leaf(r[0], source, r[2], r[4], r[5])
            for before, after in steps:
                folded = digest(before + folded + after)
            got = found[r[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf(r[0], source, r[2], r[4], r[1]), trees[source][0], root)
            assert got.proof_sha256 == digest("".join(a + b for a, b in steps))
            assert (got.folded_root, got.verified) == (folded, r[1] == r[5])


def test_repeated_single_and_no_rows(spark):
    row = (None, None, None, None, None, None, 1, 1, None)
    assert documents_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = documents_manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root == digest("-----")
    assert alone.proof_sha256 == digest("")
    twice = documents_manifest(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert [(r.root, r.verified) for r in twice] == [(digest(digest("-----") * 2), True)] * 2
