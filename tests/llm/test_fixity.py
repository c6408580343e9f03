import random

from procurelens.llm import fixity

SCHEMA = "archive string, offset long, page_id int, record string"


def test_audit_matches_a_full_comparison(spark):
    rng = random.Random(6)
    original = [(f"f{i % 3}", (i // 3) * 90, i, f"record {i}") for i in range(600)]
    replica = []
    for archive, offset, page, record in original:  # damage made up for the test
        chance = rng.random()
        if chance < 0.01:
            record += "!"
        if archive != "f2" and chance > 0.01 or archive == "f2" or chance < 0.005:
            replica.append((archive, offset, page, record))
    replica.append(("f9", 7, 999, "extra"))
    old, new = ({(a, o): r for a, o, _, r in rows} for rows in (original, replica))
    expected = {
        (*key, "missing" if key not in new else "extra" if key not in old else "corrupt")
        for key in old.keys() | new.keys() if old.get(key) != new.get(key)
    }
    hashes = [fixity.record_hashes(spark.createDataFrame(rows, SCHEMA)) for rows in (original, replica)]
    found = fixity.audit(*hashes, leaf_bytes=256).collect()
    assert {(r["archive"], r["offset"], r["status"]) for r in found} == expected and len(found) == len(expected) > 3
    assert fixity.audit(hashes[0], hashes[0], leaf_bytes=256).count() == 0


def test_archives_are_laid_out_without_gaps(spark):
    pages = spark.createDataFrame([(1, "u", "é"), (2, None, None), (2, "u", "x"), (1001, "u", ""), (None, "u", "y")], "page_id long, url string, html string")
    rows = sorted(fixity.warc_records(pages).collect(), key=lambda r: (r["archive"], r["offset"]))
    ends = {}
    for row in rows:
        assert row["offset"] == ends.get(row["archive"], 0)
        ends[row["archive"]] = row["offset"] + len(row["record"].encode())
    assert len(rows) == 5 and len(ends) == 3


def test_odd_tables(spark):
    rows = [("a", 0, 1, None), ("a", 0, 1, None), (None, 5, None, "x")]
    some = fixity.record_hashes(spark.createDataFrame(rows, SCHEMA))
    none = some.limit(0)
    assert fixity.audit(none, none).count() == 0
    assert {r["status"] for r in fixity.audit(some, none).collect()} == {"missing"}
