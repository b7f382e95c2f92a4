"""The corpus pipeline on built documents."""

import random

import corpus_pipeline


def test_each_stage_decides_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(8)
    words = {"en": "the and was with that from have this", "de": "und der die das nicht ein mit auch"}

    def text(lang, n=150):
        return " ".join(rng.choice(words[lang].split()) + rng.choice(["", "ing", "er", "e"]) for _ in range(n))

    clean = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    item = text("en", 40)
    # Made-up rows: a copy, benchmark text, a credential, and texts without letters.
    added = [(100, clean[0][1], "en"), (101, item, "en"), (102, clean[2][1][:400] + " token=abc123def456", "en"),
             (103, None, None), (104, "123 456", "en")]
    docs = spark.createDataFrame(
        [(i, t, lang, "s", len(t or "")) for i, t, lang in clean + added],
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")

    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        after[name] = {r.doc_id: r.text for r in kept.collect()}
    left = set(range(40))
    assert set(after["language"]) == left | {100, 101, 102}
    assert set(after["near duplicates"]) == left | {101, 102}
    assert set(after["benchmark text"]) == left | {102}
    assert after["secrets"][102].endswith(" [secret]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == left | {102}


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark, scratch):
    rng = random.Random(9)
    a, b, c, d, item = (" ".join(f"w{rng.randrange(900)}" for _ in range(100)) for _ in range(5))
    # Made-up rows: repeated rows, copies without an id, and an id that different texts share.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (7, d), (7, c), (None, item), (8, item + " end"), (8, a[::-1])]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t)) for i, t in rows],
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")

    def left(kept):
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)

    once = left(corpus_pipeline.one_of_each_group(spark, docs, scratch))
    assert [r for r in once if r[1] in (a, b, c, d)] == sorted([(1, a), (None, b), (2, c), (7, d)], key=str)
    clean = corpus_pipeline.no_benchmark_text(spark, docs, scratch)
    assert left(clean) == sorted([r for r in rows if item not in r[1]], key=str)
