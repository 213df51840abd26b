"""Removal of repeated passages against a plain search of every string; all texts are made up."""

import random

from gmvkit.llm import repeated_passages
from gmvkit.llm.repeated_passages import WIDTH, without_repeated_passages


def by_search(rows: list[tuple]) -> list[tuple]:
    """Look up every string of WIDTH bytes in all documents with a smaller id."""
    texts = [(10 ** 18 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first: dict[bytes, int] = {}
    for doc, text in texts:
        for k in range(len(text) - WIDTH + 1):
            first[text[k:k + WIDTH]] = min(doc, first.get(text[k:k + WIDTH], doc))
    results = []
    for (doc, text), row in zip(texts, rows):
        gone = [False] * len(text)
        for k in range(len(text) - WIDTH + 1):
            if first[text[k:k + WIDTH]] < doc:
                gone[k:k + WIDTH] = [True] * WIDTH
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        results.append((row[0], len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return results


def made_up_rows() -> list[tuple]:
    chosen = random.Random(3)
    words = ["lo", "mira", "ten", "é", "sulo", "ba", "原", "xi\n"]

    def prose(n: int) -> str:
        return " ".join(chosen.choice(words) for _ in range(n))

    common, exact = prose(30), prose(80)
    texts = [None, "", "short", exact, exact, exact + "!", exact[1:], "=" * 400, "-" + "=" * 300, prose(900), common[:49],
             common, "a" + common[:50] + "b", "ab" * 90, "ba" * 60, exact[:60] + "x" + exact[61:]]
    texts += [prose(chosen.randint(0, 60)) + chosen.choice([common, "", common[5:]]) + prose(chosen.randint(0, 60))
              for _ in range(60)]
    texts += [common * 5, exact[:70], exact[:70]]
    order = chosen.sample(range(len(texts)), len(texts))
    rows = [(k, texts[k]) for k in order]
    return rows + [(rows[0][0], exact), rows[1], rows[1], (None, exact + prose(40)), (None, exact + common), (-5, common)]


def test_equals_a_plain_search(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, block string, kept int").repartition(3)
    want = sorted(by_search(rows), key=str)
    assert sum(r[2] for r in want) > 2000
    assert sorted(((*r[:4], bytes(r[4])) for r in without_repeated_passages(docs).collect()), key=str) == want
    # more blocks and buckets give the same result
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 4000)
    assert sorted(((*r[:4], bytes(r[4])) for r in without_repeated_passages(docs.repartition(17)).collect()), key=str) == want


def test_long_texts_are_read_in_steps(monkeypatch):
    import numpy as np
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    whole = repeated_passages.digit_runs(data, np.array([2000, 2010, 5000]))
    monkeypatch.setattr(repeated_passages, "STEP", 700)
    steps = repeated_passages.digit_runs(data, np.array([2000, 2010, 5000]))
    digits = [np.repeat(x[2], x[1]) for x in (whole, steps)]
    places = [np.concatenate([np.arange(s, s + c) for s, c in zip(x[0], x[1])]) for x in (whole, steps)]
    assert (digits[0] == digits[1]).all() and (places[0] == places[1]).all()
    assert set(range(4951)) - set(places[0]) == set(range(1951, 2010))


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
