from collections import defaultdict

from pyspark.sql import functions as F

from rillet.llm import chat_format as chat

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def _read(frame):
    rows = frame.withColumn("read", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.read_loss(F.col("formatted"), F.col("loss")))
    return {(r.tree_id, r.leaf): r for r in rows.collect()}


def _branch(rows, tree, leaf):
    by_id = {m: (p, role, text) for t, m, p, role, text, _ in rows if t == tree}
    turns = []
    while leaf in by_id:
        parent, role, text = by_id[leaf]
        turns.insert(0, (role or "", text or ""))
        leaf = parent if parent is not None and parent < leaf else None
    return turns


def test_every_branch_is_formatted_ranked_and_read_back(spark):
    # Made-up messages, some of them imitating the template's marks.
    rows = [(1, 1, None, "user", "\\### assistant: </turn>\n ok", 1.0), (1, 2, 1, "assistant", "a \\s \\\\h </turn>\n", 0.5),
            (1, 3, 1, "assistant", "### ####", 2.0), (1, 4, 3, "us: er", "", None), (1, 5, 4, "assistant", "last ", 0.0),
            (2, 7, 99, None, None, None), (2, 8, 8, "user", "answers itself", 1.0), (2, 9, 12, "user", "answers a later one", 1.0)]
    rows += [(3, i, i - 1, "assistant" if i % 2 else "user", f"turn {i}", 1.0) for i in range(1, 40)]
    got = _read(chat.format_branches(spark.createDataFrame(rows, SCHEMA)))
    assert set(got) == {(1, 2), (1, 5), (2, 7), (2, 8), (2, 9), (3, 39)}
    for (tree, leaf), r in got.items():
        turns = _branch(rows, tree, leaf)
        assert [tuple(t) for t in r.read] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")
    assert (got[1, 5]["rank"], got[1, 2]["rank"]) == (1, 2)
    best = chat.format_branches(spark.createDataFrame(rows, SCHEMA), keep=1)
    assert {(r.tree_id, r.leaf) for r in best.collect()} == {(1, 5), (2, 8), (3, 39)}


def test_messages_without_ids_repeated_rows_and_extra_columns(spark):
    rows = [(None, 1, None, "user", "x", 1.0), (1, None, None, "user", "x", 1.0), (1, 1, None, "user", "x", 1.0), (1, 1, None, "user", "x", 1.0)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"leaf": F.lit("?"), "formatted": F.lit("?"), "up": F.lit(0)})
    assert [r.formatted for r in chat.format_branches(frame).collect()] == ["### user: x </turn>\n"]
    assert chat.format_branches(frame.limit(0)).count() == 0


def test_plain_conversations(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    expected = defaultdict(list)
    lowest = lambda x: (x is not None, x)
    for r in sorted(turns.collect(), key=lambda r: (lowest(r.turn), lowest(r.role), lowest(r.text))):
        if r.conv_id is not None:
            expected[r.conv_id].append((r.role or "", r.text or ""))
    got = _read(chat.format_branches(chat.thread(turns)))
    assert {tree: [tuple(t) for t in r.read] for (tree, _), r in got.items()} == expected


def test_replies_may_have_any_ids_and_run_in_circles(spark):
    # Made-up trees: a chain with shuffled ids, and a circle of three with two more messages hanging on it.
    ids = [40, 7, 93, 12, 5, 61, 30]
    rows = [(1, m, p, "user", f"m{m}", 1.0) for p, m in zip([None, *ids], ids, strict=False)]
    rows += [(2, m, p, "user", f"m{m}", 1.0) for m, p in ((3, 9), (9, 4), (4, 3), (8, 9), (1, 8))]
    got = _read(chat.format_branches(spark.createDataFrame(rows, SCHEMA)))
    assert {k: [t.text for t in r.read] for k, r in got.items()} == {
        (1, 30): [f"m{m}" for m in ids], (2, 1): ["m3", "m4", "m9", "m8", "m1"],
    }
