"""Contamination, repeated passages and near-duplicates against brute force on built rows."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from courtside.llm import components, contamination, passages, simhash


def texts(seed, n, words=90, vocabulary=400):
    """Made-up texts of random words that share whole stretches."""
    rng = random.Random(seed)
    shared = [[f"W{rng.randrange(vocabulary)}" for _ in range(words)] for _ in range(4)]
    out = []
    for _ in range(n):
        own = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(5, words))]
        a = rng.randrange(words - 10)
        out.append(" ".join(own + rng.choice(shared)[a // 3:words - a // 4] + own[:7]))
    return out


@pytest.mark.parametrize("bucket", [3, 2000])
def test_repeated_passages_equal_brute_force(spark, documents, monkeypatch, bucket):
    monkeypatch.setattr(passages, "BUCKET_STRINGS", bucket)  # 3: most windows travel alone
    given = texts(1, 60)
    first, want = {}, {}
    split = [t.split() for t in given]
    for doc, words in enumerate(split):
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    for doc, words in enumerate(split):
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < doc for j in range(i, i + 50)}
        want[doc] = " ".join(w for j, w in enumerate(words) if j not in gone)
    got = {r.doc_id: r.kept for r in passages.remove_repeats(documents(given)).collect()}
    assert got == want and any(len(want[d]) < len(given[d]) for d in want)


def test_long_texts_of_one_word_are_not_sorted_in_one_bucket(documents, monkeypatch):
    sort, most = passages.windows_seen_before, 110_000

    def bounded(strings):
        assert sum(len(s[-1].split()) - passages.WINDOW + 1 for s in strings) <= most
        return sort(strings)

    monkeypatch.setattr(passages, "windows_seen_before", bounded)
    # Made-up texts; the last repeats three words.
    given = ["For " * (4000 + i) for i in range(40)] + ["own start " + "For " * 4000 + "own end", "a b c " * 70]
    got = [r.kept for r in passages.remove_repeats(documents(given)).orderBy("doc_id").collect()]
    assert got == [given[0].strip()] + [""] * 39 + ["own start own end", given[-1].strip()]


def test_contamination_equals_brute_force(spark, documents):
    given = texts(2, 50)
    items = [" ".join(t.split()[-30:]) for t in texts(2, 12)] + ["w1 w2", "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    got = {r.doc_id: r for r in contamination.contamination_report(documents(given), benchmark).collect()}
    for doc, text in enumerate(given):
        words, hit, found = text.lower().split(), set(), set()
        for item, item_text in enumerate(items):
            own = (item_text or "").lower().split()
            n = min(13, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item)
        assert (got[doc].n_words, got[doc].n_hit, got[doc].n_items) == (len(words), len(hit), len(found))
        assert got[doc].contaminated == (20 * len(hit) >= len(words) and bool(hit))


def test_near_matches_ignore_order(spark, documents):
    words = [f"t{i}" for i in range(13)]
    docs = documents(["x " + " ".join(reversed(words)) + " y", " ".join(words[:7]) + " z" * 30 + " ".join(words[7:])])
    items = spark.createDataFrame([(5, " ".join(words))], "item_id BIGINT, text STRING")
    found = contamination.search_index(contamination.build_index(docs), items).collect()
    assert [(r.doc_id, r.item_id, r.kind, [tuple(s) for s in r.spans]) for r in found] == [(0, 5, "near", [(1, 14)])]


def test_near_duplicates_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)  # many tiles
    rng = random.Random(3)
    base = [[f"w{rng.randrange(900)}" for _ in range(400)] for _ in range(12)]
    given = [" ".join(w if rng.random() > 0.004 else "edit" for w in rng.choice(base)) for _ in range(70)] + [None, ""]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(given)).collect()}
    prints = {d: int(r.fingerprint, 16) for d, r in got.items()}
    root = {d: d for d in got}
    for _ in root:
        for a, b in combinations(sorted(root), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert {d: r.component_id for d, r in got.items()} == root
    assert 12 <= len(set(root.values())) < len(given)


def test_fingerprint_votes_with_the_hashes_of_spark(spark):
    text = "The quick Brown fox jumps over the lazy dog"
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s STRING")
              .select(F.xxhash64("s")).collect()]
    assert hashes == [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) == want


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(20, 60)]
    star = [(5, i) for i in range(100, 160)] + [(3, 159), (7, 7)]
    found = components.connected_components(spark.createDataFrame(chain + star, "a BIGINT, b BIGINT"))
    roots = {r.node: r.root for r in found.collect()}
    assert all(roots[i] == 20 for i in range(20, 61))
    assert all(roots[i] == 3 for i in (3, 5, *range(100, 160)))
