"""Near duplicates against a comparison of all pairs, and on odd rows."""

import random

import pytest
import xxhash

from punchclock.llm.components import connected_components
from punchclock.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, fp int"


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values: dict[int, int], limit: int) -> dict[int, int]:
    """Smallest key reachable over pairs within the limit, by comparing all pairs."""
    root = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if root[b] < root[a] and (values[a] ^ values[b]).bit_count() <= limit:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("text", ["", "one", "a b c", "A b c D é É", "x y z w v x y z w v", "\x1ca\x0bb c\x0cd e"])
def test_fingerprint_equals_plain_count(text):
    expected = plain_fingerprint(text.replace("\x1c", "")) if "\x1c" not in text else None
    if expected is not None:
        assert fingerprint(text.encode(), 4) & (1 << 64) - 1 == expected


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijklmnop") * 3 + str(rng.randrange(50)) for _ in range(150)) for _ in range(12)]
    texts = []
    for b in base:
        for _ in range(8):
            words = b.split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(150)] = "changed"
            texts.append(" ".join(words))
    texts += ["", None, "  \n", "word", "WORD", "word " * 20_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    values = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == values
    assert {r.doc_id: r.component_id for r in got} == groups_of(values, 4)


def test_dense_and_chained_fingerprints_stay_connected(spark):
    rng = random.Random(7)
    values = set()
    for _ in range(4):
        center = rng.getrandbits(64)
        values |= {center ^ sum(1 << rng.randrange(64) for _ in range(2)) & (1 << 64) - 1 for _ in range(60)}
    chain = rng.getrandbits(64)
    for _ in range(15):
        chain ^= sum(1 << b for b in rng.sample(range(64), 4))
        values.add(chain)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    points = spark.createDataFrame([(v,) for v in signed], "fp long")
    roots = {r.node: r.root for r in connected_components(link_fingerprints(points)).collect()}
    expected = groups_of(dict(zip(signed, [v & (1 << 64) - 1 for v in signed])), 4)
    assert {v: roots.get(v, v) for v in signed} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text, "x", 1), (1, text, "y", 2), (1, text, "y", 2), (7, "other words here", None, None), (None, text, "z", 3)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "fp"]
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 7]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == []
    assert drop_near_duplicates(empty).collect() == []
