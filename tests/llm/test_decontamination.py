import hashlib
import re

import numpy as np

from rillet.llm import decontamination
from rillet.llm.fm_index import FMIndex, sort_suffixes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _plain(text, windows):
    """Compare every place of the text with every window."""
    words, hit, items = _words(text), set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            if found := windows.get(tuple(words[i : i + size])):
                hit |= set(range(i, i + size))
                items |= found
    return len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def _windows(items):
    windows = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item_id))
    return windows


def test_suffixes_and_search_equal_plain_comparison():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 3, n) for n in (0, 40, 1, 300, 25)]
    docs += [docs[3], docs[3][5:], np.zeros(70, np.int64)]
    text = rng.integers(0, 4, 500)
    assert sort_suffixes(text).tolist() == sorted(range(500), key=lambda i: text[i:].tolist())
    index = FMIndex(docs)
    starts = index.ends - [len(d) + 1 for d in docs]
    for phrase in ([0], [2, 1], [0] * 9, [1, 0, 2, 1], docs[3][10:22].tolist(), [2] * 12, [7]):
        row = np.array([[-1] * (12 - len(phrase)) + [p if p < 3 else -2 for p in phrase]])
        low, high = index.search(row)
        found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert found == [s + i for s, d in zip(starts, docs) for i in range(len(d) - len(phrase) + 1) if d[i : i + len(phrase)].tolist() == phrase]


def test_whole_corpus_equals_plain_comparison(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 20_000)
    windows = _windows((r.item_id, r.text) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect())
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    expected = [(r.doc_id, *_plain(r.text, windows)) for r in rows]
    got = decontamination.document_contamination(spark, odd_dir).collect()
    assert any(r.contaminated for r in got)
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_passages_are_cut_out_and_all_else_stays(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, f"Intro {passage}."), (2, "Short Item"), (None, None), (3, "...")], "item_id long, text string")
    texts = [f"Before, ONE two  three four\nfive six seven eight nine ten eleven! After é", "a short, item b SHORT item", None, "", "clean text", passage]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, found string")
    out = decontamination.remove_passages(docs, benchmark)
    assert out.columns == docs.columns
    assert [(r.text, r.found) for r in sorted(out.collect())] == [("Before, ! After é", "x"), ("a  b ", "x"), (None, "x"), ("", "x"), ("clean text", "x"), ("", "x")]
    assert decontamination.remove_passages(docs.limit(0), benchmark).count() == 0
    assert decontamination.remove_passages(docs, benchmark.limit(0)).count() == 6


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string").selectExpr("*", "1 AS found", "2 AS _found", "3 AS `a.b`")
    items = spark.createDataFrame([("i", "b")], "item_id string, text string")
    cleaned = decontamination.remove_passages(docs, items)
    assert cleaned.columns == docs.columns and (cleaned.first().found, cleaned.first()._found) == (1, 2)
