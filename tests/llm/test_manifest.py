"""Merkle proofs against trees built in plain Python."""

import itertools
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[str]:
    return [level[p] for k, level in enumerate(tree[:-1]) if (p := (place >> k) ^ 1) < len(level)]


@pytest.fixture(scope="module")
def rows():
    made = [(i, f"text {i}", "de", "s", i) for i in range(37)] + [(100 + i, "é日", None, None, None) for i in range(6)]
    return made + [(200, None, "", "x", 0), (201, "", "fr", "x", 0), (5, "again", "de", "s", 1), (None, "no id", "de", "s", 1)]


def test_proofs_of_all_and_of_some_rows(spark, rows):
    table = spark.createDataFrame([(*r, h(str(r))) for r in rows], SCHEMA)
    leaves = manifest.manifest_leaves(table, "lang", "doc_id").withColumn("claimed", F.col("node"))
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, h(str(r))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    nodes = manifest.merkle_nodes(leaves, 3)
    for chosen in ("true", "place % 5 = 1", "place = 0"):
        proofs = manifest.multiproofs(leaves.where(chosen), nodes, 3).collect()
        assert len(proofs) == leaves.where(chosen).count()
        for r in proofs:
            tree = trees[r.tree]
            assert (r.leaf, r.subroot, r.root, r.folded_root) == (tree[0][r.place], tree[-1][0], top[-1][0], top[-1][0])
            assert r.proof == siblings(tree, r.place) + siblings(top, r.tree)
    changed = leaves.where("place = 2").withColumn("claimed", F.lit(h("other")))
    assert all(r.folded_root != r.root for r in manifest.multiproofs(changed, nodes, 3).collect())


def test_no_node_of_a_multiproof_is_needless():
    def enough(given: set, size: int, places) -> bool:
        known, level = set(places) | {p for at, p in given if at == 0}, 0
        while size > 1:
            if any((p ^ 1) < size and (p ^ 1) not in known for p in known):
                return False
            known = {p >> 1 for p in known} | {p for at, p in given if at == level + 1}
            level, size = level + 1, (size + 1) // 2
        return True

    for size in range(1, 9):
        for k in range(1, size + 1):
            for places in itertools.combinations(range(size), k):
                missing = set(manifest.missing_nodes(np.array(places), size))
                assert enough(missing, size, places)
                assert not any(enough(missing - {one}, size, places) for one in missing)


def test_registered_proofs_notice_tampering(spark, rows, tmp_path):
    from zlib import crc32

    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    table.write.parquet(f"{tmp_path}/full/documents.parquet")
    got = manifest.document_manifest(spark, f"{tmp_path}/full").collect()
    assert len(got) == len(rows)
    lengths = {r[0]: r[4] for r in rows}
    for r in got:
        tampered = r.doc_id is not None and lengths[r.doc_id] is not None and crc32(str(r.doc_id).encode()) % 7 == 0
        assert r.verified == (r.folded_root == r.root) == (not tampered)
    assert {r.leaf for r in got if r.doc_id == 200} == {h("3:200", "1:x", "0:", "1:0", "-")}
    for name, limit in (("one", 1), ("none", 0)):
        table.limit(limit).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        left = manifest.document_manifest(spark, f"{tmp_path}/{name}").collect()
        assert [r.leaf == r.subroot == r.root for r in left] == [True] * limit
