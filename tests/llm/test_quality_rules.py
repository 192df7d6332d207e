import random
import re
from collections import Counter, defaultdict

import pytest

from rillet.llm import quality_rules

SCHEMA = "doc_id long, text string, source string"


def _counts(text):
    text = text or ""
    word = re.compile("[^\x20\x09-\x0d]+")
    words = word.findall(text)
    lines = [x for x in text.split("\n") if word.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def _prose(seed, n=40):
    return " ".join(f"w{(seed * 7919 + i * 104729) % 99991}" for i in range(n))


def test_counts_equal_plain_python(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    got = {r.doc_id: r for r in quality_rules.document_quality(spark, small_dir).collect()}
    assert len(got) == len(rows)
    for r in rows:
        x = got[r.doc_id]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == _counts(r.text)
        assert x.base_failed == (x.n_words < 10 or 100 * x.n_repeat_words > 20 * x.n_words)
        assert not (x.base_failed and x.kept)


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\t", "a b c d e a b c d e", "a a a a a a a", "x\n\nx\n x\ny#|", "é ü \x0b ß", "one two three four", "a b c d e f " * 3000]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, t in enumerate(texts):
        x = got[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == _counts(t)


def _corpus():
    footer = "Follow us for more stories and subscribe to the weekly letter of our editors"
    rows = [(i, f"{_prose(i)}\n{footer}", "a") for i in range(30)]
    rows += [(100 + i, f"Short note number {i} from the desk\n{footer}", "a") for i in range(3)]
    rows += [(200 + i, f"{_prose(999)}\n{_prose(998)}", "a") for i in range(40)]  # copies of one document
    rows += [(300, f"Short note of another host\n{footer}", "b")]
    return rows


def test_boilerplate_is_removed_per_host_and_depleted_documents_rejected(spark):
    docs = spark.createDataFrame(_corpus(), SCHEMA)
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert all(got[i].kept and len(got[i].removed_lines) == 1 for i in range(30))
    assert not any(got[100 + i].kept for i in range(3))
    assert all(got[200 + i].kept and not got[200 + i].removed_lines for i in range(40))
    assert got[300].kept and not got[300].removed_lines


def test_filter_keeps_columns_rows_and_clean_texts(spark):
    rows = [(d, t, s, len(t), "x") for d, t, s in _corpus()] + [(None, _prose(5000), None, 0, None), (None, _prose(5000), None, 0, None), (400, None, "a", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_chars long, kept string")
    out = quality_rules.filter_documents(docs)
    assert out.columns == docs.columns
    got = out.collect()
    assert len(got) == 30 + 40 + 1 + 2
    by_id = {r.doc_id: r for r in got}
    assert by_id[3].text == _prose(3) and by_id[3].n_chars == len(_prose(3)) and by_id[3].kept == "x"
    assert by_id[200].text == _corpus()[33][1]
    assert quality_rules.filter_documents(docs.limit(0)).count() == 0


def test_shared_lines_longer_than_a_documents_own_are_found(spark):
    licence, notice = _prose(70001, 24), _prose(80001, 23)
    docs = spark.createDataFrame([(i, f"{licence}\n{_prose(i, 20)}\n{notice}", "a") for i in range(60)], SCHEMA)
    got = quality_rules.judge(docs).collect()
    assert all(len(r.removed_lines) == 2 and not r.kept for r in got)


def test_many_copies_of_one_document_do_not_shield_a_shared_line(spark):
    footer = "Follow us for more stories and subscribe to the weekly letter of our editors"
    rows = [(i, f"{_prose(i)}\n{footer}", "a") for i in range(30)]
    body = _prose(999, 200).split()
    edited = lambda k: " ".join([*body[:k], f"edit{k}", *body[k + 1 :]])
    copied = [edited(k % 200) if k < 20 else " ".join(body) for k in range(150)]
    rows += [(1000 + k, f"{_prose(998)}\n{text}\n{footer}", "a") for k, text in enumerate(copied)]
    got = quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept and len(r.removed_lines) == 1 for r in got)


@pytest.mark.parametrize("own_words", [6, 12, 30, 60])
def test_pages_that_are_nearly_all_boilerplate_are_rejected(spark, own_words):
    template = "\n".join(_prose(50_000 + k, 12) for k in range(20))
    rows = [(i, f"{template}\n{_prose(i, own_words)}", "a") for i in range(100)]
    got = quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(len(r.removed_lines) == 20 and not r.kept for r in got)


def _plain_verdicts(rows, limit=20):
    """Whether each document is kept, comparing all texts with each other."""
    pairs = lambda text: set(zip(text.split(), text.split()[1:], strict=False))
    texts = {t: pairs(t) for _, t, _ in rows}
    group = {t: t for t in texts}
    for a in texts:
        for b in texts:
            if len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b]):
                old, new = group[b], group[a]
                group = {t: new if g == old else g for t, g in group.items()}
    members = defaultdict(list)
    for t, g in group.items():
        members[g].append(t)
    for alike in members.values():
        own = lambda t: any(not pairs(line) & set().union(*(texts[o] for o in alike if o != t)) for line in t.split("\n"))
        if 2 * sum(map(own, alike)) > len(alike):
            group.update((t, t) for t in alike)
    carriers = defaultdict(set)
    for _, t, host in rows:
        for line in t.split("\n"):
            carriers[host, line].add(group[t])
    frequent = {key for key, documents in carriers.items() if len(documents) > limit}
    chars = lambda t, host, all_lines: sum(len(x) for x in set(t.split("\n")) if all_lines or (host, x) not in frequent)
    return {d: 2 * chars(t, host, False) >= chars(t, host, True) for d, t, host in rows}


def test_verdicts_equal_comparison_of_all_texts(spark):
    draw = random.Random(5)
    line = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    template, footer = [line(12) for _ in range(12)], line(15)
    texts = [("a", "\n".join([*template, line(draw.randint(6, 20))])) for _ in range(30)]  # pages of a template
    texts += [("b", "\n".join([*template, line(8)])) for _ in range(15)]  # too few on this host
    texts += [("a", f"{line(draw.choice([5, 60]))}\n{footer}") for _ in range(40)]
    article = [line(40) for _ in range(5)]
    texts += [("a", "\n".join(article))] * 30
    for _ in range(60):  # copies with some words changed
        words = [x.split() for x in article]
        for _ in range(3):
            draw.choice(words)[draw.randrange(40)] = line(1)
        texts.append(("a", "\n".join(map(" ".join, words))))
    rows = [(i, t, host) for i, (host, t) in enumerate(texts)]
    expected = _plain_verdicts(rows)
    assert {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()} == expected
    assert Counter(expected.values())[False] > 40


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame(_corpus(), SCHEMA).selectExpr("*", "1 AS _removed", "2 AS _key", "3 AS row", "4 AS removed_lines", "5 AS `a.b`")
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 71
