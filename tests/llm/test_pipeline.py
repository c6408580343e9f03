import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    # "grobnik" is a made-up insult and the token a made-up credential.
    rows = [(i, say(80) + (" grobnik grobnik" if i % 4 == 0 else ""), "xx", f"s{i % 3}") for i in range(200)]
    item = say(20)
    rows += [(300, rows[1][1], "xx", "s1"), (301, f"{say(30)} {item}", "xx", "s2"), (302, f"token = Zx81Kq7712mM {say(60)}", "xx", "s1"),
             (303, None, None, None), (None, say(70), "xx", "s0")]
    docs = [(i, text, lang, source, len(text or "")) for i, text, lang, source in rows]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    current = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, folder)
        kept[name] = {r["doc_id"] for r in current.select("doc_id").collect()}
        if name == "secrets":
            assert current.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert current.where("doc_id = 302 and text like '[SECRET] %'").count() == 1
    clean = {i for i in range(200) if i % 4}
    assert kept["toxicity"] == clean | {300, 301, 302, 303, None}
    assert kept["near_duplicates"] == clean | {301, 302, 303, None}
    assert kept["decontamination"] == kept["secrets"] == kept["mixing"] == clean | {302, 303, None}
    assert corpus_pipeline.run(spark, folder).count() == len(kept["mixing"])
