"""All stages over rows made up for the test: clean documents stay whole, everything else goes."""

import random

import corpus_pipeline


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefgh") + pick.choice("aeiou") + pick.choice("klmnrst") * pick.randrange(1, 3) + pick.choice("aeiou")
                    + pick.choice("bcdfgklmnprst") for _ in range(n))


def test_clean_documents_stay_and_copies_junk_and_leaks_go(spark, scratch):
    clean = {i: prose(i, 120) for i in range(12)}
    item = prose("item", 30)
    texts = clean | {20: clean[3], 21: " ".join(["new", *clean[4].split()[1:]]), 22: "x " * 80, 23: None, 24: "",
                     25: f"{prose(25, 60)} {item} {prose(26, 60)}", 26: f"{prose(27, 100)}\n{clean[5]}"}
    spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i: r.text for i, r in kept.items()} == clean | {26: prose(27, 100)}
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in kept.values())
