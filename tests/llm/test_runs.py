"""Periodic runs against brute force."""

import hashlib
import random

import pytest

from courtside.llm import runs


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)  # smallest period first
            i = max(i + 1, j)
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        words = [rng.choice("abcde"[:rng.randrange(1, 6)]) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = [rng.choice("abcdef") for _ in range(rng.randrange(1, 5))] * rng.randrange(2, 9)
        yield " ".join(words)


@pytest.mark.parametrize("batch", [1, 300, 200_000])
def test_runs_equal_brute_force(documents, batch):
    given = list(made_up_texts(1, 250))
    got = {r.doc_id: r for r in runs.periodic_runs(documents(given), batch).collect()}
    for doc, text in enumerate(given):
        words = text.split()
        want = brute_runs(words)
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert [tuple(r) for r in got[doc].runs] == want
        assert got[doc].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_run_with_most_repeats(documents):
    given = ["x " + "a b " * 4 + "y " + "c " * 7 + "z " + "d " * 7, "no repeats here", None]
    got = runs.run_report(documents(given)).orderBy("doc_id").collect()
    assert tuple(got[0])[1:6] == (3, 10, 7, 1, 7000)
    assert got[0].runs_sha256 == hashlib.sha256(b"1,8,2\n10,7,1\n18,7,1\n").hexdigest()
    assert got[0].collapsed_sha256 == hashlib.sha256(b"x a b y c z d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:7] == (0, None, None, None, None, empty)
    assert tuple(got[2])[1:] == (0, None, None, None, None, empty, empty)
