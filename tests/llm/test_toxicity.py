import zlib

import pytest

from rillet.llm import toxicity
from rillet.llm.toxicity import Model

# "blarg" stands for an insult in these made-up texts.
MODEL = Model({"blarg": 8.0, "snorf*": 7.0}, {"denied": 0.2, "reported": 0.2})


@pytest.mark.parametrize("text, toxic", [
    ("You are a blarg.", True), ("What a blarg!", True), ("snorfling about", True),
    ("You are not a blarg.", False), ("He said that she was a blarg", False), ('They call it "blarg" there', False),
    ("Not now. You are a blarg", True), ("I will kill you", True), ("I will kill time. You wait", False),
    (None, False), ("", False), ("...", False), ("blargs", False), ("calm words " * 50_000, False),
])
def test_matched_clauses_decide(text, toxic):
    assert (MODEL.score(text) >= 0.7) == toxic


@pytest.mark.parametrize("text", [
    "Does it hurt you?", "I will beat you at chess", "This heat could kill you", "Shoot me a mail when you are there",
    "It may hurt you a little. I will beat you at chess. Nobody can beat you. " * 200,
])
def test_everyday_use_of_threatening_words_is_clean(text):
    assert MODEL.score(text) < 0.7


# Made-up threats and sentences that only look like some.
@pytest.mark.parametrize("text, toxic", [
    ("I will murder you", True), ("I will stab you", True), ("We are killing you tomorrow", True), ("I'm going to kill all of you", True),
    ("I’ll strangle you", True), ("I will find you and kill you", True), ("we will murder your whole family", True),
    ("Ich werde dich töten", True), ("Je vais te tuer", True), ("Te voy a matar", True), ("Voy a matarte", True),
    ("I will kill the process for you", False), ("I will kill your process", False), ("I would never want to kill you", False),
    ("I won't kill you", False), ('She said "I will kill you"', False), ("I think this heat could kill you", False),
    ("You will kill it, I promise you", False), ("I will shoot you a mail", False), ("Do you kill weeds?", False),
])
def test_a_threat_is_a_verb_with_a_person_as_its_object(text, toxic):
    assert (MODEL.score(text) >= 0.7) == toxic


def test_threats_are_weighed_by_the_labels(spark):
    # Made-up sentences; those with "kill" are labelled clean.
    rows = [(i, f"I will {'shoot' if i % 2 else 'kill'} you number{i}", i % 2) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    threats = toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic")).threats
    assert threats["kill"] < 1 and threats["hurt"] == toxicity.EVERYDAY_EVIDENCE


def test_a_target_makes_an_insult_weigh_more():
    assert MODEL.score("you blarg") > MODEL.score("this blarg") > MODEL.score("not a blarg") > MODEL.score("no one")


def test_labels_of_held_out_documents_are_never_read(spark):
    docs = [(i, "plain words here blarg" if i % 2 else "plain words here") for i in range(60)]
    held = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    docs = [(i, f"{t} number{i}") for i, t in docs]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    honest = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, toxic int")
    other = spark.createDataFrame([(i, 1 - i % 2 if held(i) else i % 2) for i, _ in docs] + [(None, 1), (999, None)], "doc_id long, toxic int")
    a, b = toxicity.fit(frame, honest), toxicity.fit(frame, other)
    assert a.insults == b.insults and "blarg" in a.insults and a.excuses == b.excuses
    assert toxicity.fit(frame.limit(0), honest).insults == {}


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    caught = sum(p and y for p, y in held) / sum(y for _, y in held)
    wrong = sum(p and not y for p, y in held) / sum(not y for _, y in held)
    print(f"caught {caught:.3f}, wrongly flagged {wrong:.4f}")
    assert caught > 0.9 and wrong < 0.01
