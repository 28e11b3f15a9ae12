"""The manifest against a plain tree built in one go."""

from hashlib import sha256

import pytest

from logweave.llm import manifest

SCHEMA = "doc_id long, lang string, text string, seen string, tree string, size long"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at):
    """Root of a row of nodes, and the siblings of node ``at``."""
    siblings = []
    while len(nodes) > 1:
        siblings += [nodes[i] for i in {at // 2 * 2, at // 2 * 2 + 1} - {at} if i < len(nodes)]
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    roots = [climb([leaf(*r[:3]) for r in groups[g]], 0)[0] for g in order]
    out = []
    for i, g in enumerate(order):
        leaves = [leaf(*r[:3]) for r in groups[g]]
        for j, row in enumerate(groups[g]):
            root, beyond = climb(roots, i)
            out.append((row[0], leaves[j], roots[i], root, h(*climb(leaves, j)[1], *beyond), row[2] == row[3]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bits", [2, 12])
def test_proofs_equal_a_plain_tree(spark, bits):
    sizes = {"de": 1, "en": 37, "é": 16, "": 2, None: 5}
    rows = [(i, lang, f"text {i}", f"text {i}" if i % 3 else "other", "own", 7) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", None, None, None, None), (4, "en", "", "", None, None), (4, "en", "", "", None, None)]
    got = manifest.verify_rows(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "text"], ["doc_id", "lang", "seen"], bits=bits)
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got.collect()]
    assert sorted(found, key=repr) == expected([r[:4] for r in rows])
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got.collect())


def test_positions_follow_the_order_of_completion():
    for size in range(1, 40):
        levels = (size - 1).bit_length()
        nodes = list(manifest.build_subtree([str(i) for i in range(size)], levels))
        assert [manifest.position(level, index, size) for level, index, _ in nodes] == list(range(len(nodes)))


def test_no_rows(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_rows(rows, ["text"], ["seen"]).count() == 0
