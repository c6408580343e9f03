import random

import pytest
import xxhash

from procurelens.llm import simhash
from procurelens.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(values, distance):
    """Smallest reachable index for each value, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b c d", "É x y É x y É", "a b c " * 70000])
def test_fingerprint_of_odd_texts(text):
    data = None if text is None else text.encode()
    assert simhash.fingerprint(data, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 2])
def test_links_connect_exactly_the_near_fingerprints(spark, distance):
    rng = random.Random(5)
    values = [0, -1, 1, -(2**63)]
    for _ in range(12):  # chains and clusters around random centres
        value = rng.getrandbits(64)
        for _ in range(9):
            for _ in range(rng.choice([1, 2, 3])):
                value ^= 1 << rng.randrange(64)
            values.append(value - 2**64 if value >> 63 else value)
    values = list(dict.fromkeys(values))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = plain_components(values, distance)
    groups = {}
    for value, root in zip(values, expected):
        groups.setdefault(root, []).append(value)
    for members in groups.values():
        assert {roots.get(v, v) for v in members} == {min(members)}


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_groups_with_nulls_repeats_and_clashing_columns(spark):
    long_text = " ".join(f"word{i}" for i in range(400))
    rows = [
        (5, long_text, 1), (3, long_text.upper(), 1), (3, long_text.upper(), 1), (9, long_text.replace(" ", "\n\t") + " ", 1),
        (None, long_text, 1), (7, None, 1), (2, "", 1), (None, "quite another text", None), (4, "some short text", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.near_duplicate_groups(docs).collect())
    assert found == [(0, 0), (0, 3), (2, 2), (3, 3), (3, 3), (4, 4), (5, 3), (7, 2), (9, 3)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
