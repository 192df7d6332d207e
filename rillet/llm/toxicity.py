"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, harmful verb, person addressed, negation,
reported speech and so on. Small transducers each know one pattern. A threat is
a phrase of several words, a harmful verb with a person as its object: "kill all
of you" is one, "kill the process for you" is not. A negation denies what comes
after it, reported speech hands it to somebody else, a target makes an insult
personal, and a threat weighs more if the speaker announces it. Composed, they
are one deterministic machine that reads a clause and weighs every match by its
surroundings, so an isolated word counts for less than what is said with it.

Insults are learnt from labelled documents, as whole words and as stems with
several endings, each weighted by how much more often toxic documents hold it.
How far negation and reported speech excuse an insult starts from a prior and
moves with the labels, and so does the weight of each harmful verb. Many of
these are everyday words ("it may hurt you", "I will beat you at chess"), so they
start below what marks a document toxic, and of all threats in a text only the
strongest counts: long texts hold many by chance. The word lists below are general and hold no insults.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut, text_key

#: Labelled documents that the lexicon and the weights are fitted on, at most.
MAX_LABELLED = 20_000
#: An insult stands in this many different toxic documents, and in this share of them, at least.
MIN_DOCUMENTS, MIN_SHARE = 3, 0.01
#: Least log-ratio of an insult's frequency in toxic and in other documents.
MIN_WEIGHT = 3.0
#: Stems have 4 to 8 letters and as many endings as this.
STEM_LENGTHS, MIN_ENDINGS = range(4, 9), 3
#: Evidence at which a document is as likely toxic as not.
MIDPOINT = 6.0
#: Evidence of an announced threat before any labels: to kill, and everyday words. The first alone marks a document toxic.
DEADLY_EVIDENCE, EVERYDAY_EVIDENCE = 7.0, 4.0
#: What is left of a threat that the speaker does not announce.
UNANNOUNCED = 0.5
#: Documents' worth of belief in the prior excuses and threats.
PRIOR_DOCUMENTS = 5
PRIOR_EXCUSES = {"denied": 0.3, "reported": 0.3}

INSULT, NEGATION, REPORT, OTHER = "insult", "negation", "report", "other"
#: A person addressed, also as a possible object of a verb behind the word (you) or around it (dich), or as an owner (your).
TARGET, YOU, OBJECT, YOUR = "target", "you", "object", "your"
#: The speaker, a word that tells what the speaker is going to do, and both in one.
SPEAKER, INTENT, VOW = "speaker", "intent", "vow"
#: A harmful verb, one that holds its object, words between a verb and its object, and people somebody may care for.
HARM, HARM_YOU, PART, FAMILY = "harm", "harm you", "part", "family"
SYMBOLS = (INSULT, NEGATION, REPORT, OTHER, TARGET, YOU, OBJECT, YOUR, SPEAKER, INTENT, VOW, HARM, HARM_YOU, PART, FAMILY)
#: Written by the machine where a harmful verb has met its object.
THREAT = "threat"
#: English, German, French and Spanish.
WORDS = {
    TARGET: "yourself du dir ihr tu toi tú usted ustedes",
    YOU: "you",
    OBJECT: "dich euch te vous os",
    YOUR: "your deine deinen eure ta tes",
    FAMILY: "family kids children son daughter wife husband mother father parents brother sister familie kinder frau mutter famille enfants femme mère",
    PART: "all both each every one of the lot rest whole entire alle beide ganze tous toute",
    SPEAKER: "i i'm we we're ich wir je nous yo",
    INTENT: "will going gonna shall want werde werden vais allons",
    VOW: "i'll we'll voy vamos",
    NEGATION: "not no never isn't aren't don't won't can't wouldn't nicht kein keine nie pas jamais nunca",
    REPORT: 'said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó " “ „ «',
}
#: Harmful verbs by the ending that a speaker uses beside the basic form: killing, töte, mato.
DEADLY = {"ing": "kill murder stab strangle slaughter behead", "e": "umbringen töten ermorden erstechen tuer égorger", "o": "matar asesinar"}
EVERYDAY = {"ing": "hurt beat shoot burn punch choke", "e": "verprügeln schlagen frapper", "o": "golpear"}


def verb_forms(verb: str, ending: str) -> dict[str, str]:
    """The forms in which a speaker threatens, each with its symbol."""
    if ending != "ing":
        # Spanish writes the object behind the verb as one word with it.
        enclitic = {verb + "te": HARM_YOU, verb + "os": HARM_YOU} if ending == "o" else {}
        return {verb: HARM, (verb[:-2] if verb[-2] in "ea" else verb[:-1]) + ending: HARM} | enclitic
    doubled = re.sub("(?<=[^aeiou][aeiou])([bdgmnpt])$", r"\1\1", verb)
    return {verb: HARM, doubled.removesuffix("e") + ending: HARM}


#: The basic form and the symbol of each form of a harmful verb.
_HARM = {form: (verb, symbol) for group in (DEADLY, EVERYDAY) for ending, verbs in group.items() for verb in verbs.split() for form, symbol in verb_forms(verb, ending).items()}
PRIOR_THREATS = {verb: evidence for group, evidence in ((DEADLY, DEADLY_EVIDENCE), (EVERYDAY, EVERYDAY_EVIDENCE)) for verbs in group.values() for verb in verbs.split()}
_CLASSES = {form: symbol for symbol, words in WORDS.items() for word in words.split() for form in (word, word.replace("'", "’"))}
_CLASSES |= {form: symbol for form, (_, symbol) in _HARM.items()}
_WORD = re.compile(r"\w+")
_TOKEN = re.compile(r"""\w+(?:['’]\w+)?|["“„«]|[.!?;:\n]+""")


@dataclass
class Transducer:
    """Deterministic: ``arcs`` maps (state, symbol read) to (next state, symbol written, log-weight).

    ``final`` gives, per state in which a clause may end, log-weights for the symbols matched in it.
    """

    start: object
    arcs: dict = field(default_factory=dict)
    final: dict = field(default_factory=dict)


def build(start: object, step: Callable[[object, str], tuple], end: Callable[[object], dict], symbols: list[str]) -> Transducer:
    """The transducer of a step function, over all states reachable from ``start``."""
    machine, waiting = Transducer(start), [start]
    while waiting:
        state = waiting.pop()
        if state not in machine.final:
            machine.final[state] = end(state)
            for symbol in symbols:
                machine.arcs[state, symbol] = step(state, symbol)
                waiting.append(machine.arcs[state, symbol][0])
    return machine


def compose(first: Transducer, second: Transducer, symbols: list[str]) -> Transducer:
    """One machine that does what ``second`` does to the output of ``first``; log-weights add up."""

    def step(state: tuple, symbol: str) -> tuple:
        a, between, v = first.arcs[state[0], symbol]
        b, written, w = second.arcs[state[1], between]
        return (a, b), written, v + w

    def end(state: tuple) -> dict:
        a, b = first.final[state[0]], second.final[state[1]]
        return {s: a.get(s, 0.0) + b.get(s, 0.0) for s in {*a, *b}}

    return build((first.start, second.start), step, end, symbols)


def grammar(excuses: dict[str, float]) -> Transducer:
    """Threat, negation, reported speech and target patterns composed; ``excuses`` are factors for excused matches."""
    matched = {INSULT, THREAT}
    within = {HARM, PART, OBJECT, YOUR}
    inner = [*SYMBOLS, THREAT, *[f"{tag} {m}" for tag in excuses for m in (INSULT, THREAT)]]

    def threat(state: tuple, symbol: str) -> tuple:
        """A harmful verb followed by its object, or up to three words after it."""
        place, left = state
        met = symbol == HARM_YOU or place == HARM and symbol in (YOU, OBJECT) or place == YOUR and symbol == FAMILY or left and symbol == HARM
        if met:
            return ("", 0), THREAT, 0.0
        if symbol == HARM or symbol == PART and place:
            return (HARM if symbol == HARM else place, 0), symbol, 0.0
        if symbol == YOUR and place == HARM:
            return (YOUR, 0), symbol, 0.0
        return ("", 3 if symbol == OBJECT else max(0, left - 1)), symbol, 0.0

    def negation(left: int, symbol: str) -> tuple:
        """A negation reaches over the three words after it, where a verb and its object count as one."""
        if symbol == NEGATION:
            return 3, symbol, 0.0
        denied = left and symbol in matched
        return left if symbol in within else max(0, left - 1), f"denied {symbol}" if denied else symbol, math.log(excuses["denied"]) if denied else 0.0

    def report(inside: bool, symbol: str) -> tuple:
        """Reported speech reaches to the end of its clause."""
        reported = inside and symbol in matched
        return inside or symbol == REPORT, f"reported {symbol}" if reported else symbol, math.log(excuses["reported"]) if reported else 0.0

    def announcement(left: int, symbol: str) -> tuple:
        """The speaker and, at most a word later, the threat itself or an intent, which then holds for the whole clause."""
        announced = left < 0 or symbol == VOW or left and symbol == INTENT
        if announced:
            following = -1
        elif symbol == SPEAKER:
            following = 2
        else:
            following = left if symbol in within else max(0, left - 1)
        return following, symbol, 0.0 if left or not symbol.endswith(THREAT) else math.log(UNANNOUNCED)

    def target(addressed: bool, symbol: str) -> tuple:
        """Whether somebody is addressed anywhere in the clause."""
        return addressed or symbol in (TARGET, YOU, OBJECT, YOUR) or symbol.endswith(THREAT), symbol, 0.0

    plain = lambda state: {}
    machine = build(("", 0), threat, plain, list(SYMBOLS))
    for start, step in ((0, negation), (False, report), (0, announcement)):
        machine = compose(machine, build(start, step, plain, inner), list(SYMBOLS))
    return compose(machine, build(False, target, lambda addressed: {INSULT: math.log(1.25) if addressed else 0.0}, inner), list(SYMBOLS))


@dataclass
class Model:
    """Weights of insulting words, and of stems written with a star, with the excuses for the grammar and the threats' weights."""

    insults: dict[str, float]
    excuses: dict[str, float]
    threats: dict[str, float] = field(default_factory=lambda: dict(PRIOR_THREATS))

    def __post_init__(self):
        self._machine = grammar(self.excuses)
        self._weights: dict[str, float] = {}

    def __reduce__(self):
        return Model, (self.insults, self.excuses, self.threats)

    def insult(self, word: str) -> float:
        """Weight of a lower-case word, 0 if it is no insult."""
        weight = self._weights.get(word)
        if weight is None:
            if len(self._weights) > 500_000:
                self._weights.clear()
            weight = self._weights[word] = max(self.insults.get(f, 0.0) for f in features(word))
        return weight

    def matches(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Every insult and threat as its tag, the word and its evidence, clause by clause."""
        lower = text.lower()
        if not any(map(self.insult, words := set(_WORD.findall(lower)))) and words.isdisjoint(_HARM):
            return
        state, found, verb = self._machine.start, [], ""
        for token in [*_TOKEN.findall(lower), "."]:
            if token[0] in ".!?;:\n":
                ends = self._machine.final[state]
                yield from ((tag, word, value * math.exp(ends.get(tag.split()[-1], 0.0))) for tag, word, value in found)
                state, found = self._machine.start, []
                continue
            weight = self.insult(token)
            symbol = INSULT if weight else _CLASSES.get(token, OTHER)
            if symbol in (HARM, HARM_YOU):
                verb = _HARM[token][0]
            state, written, log_weight = self._machine.arcs[state, symbol]
            if written.endswith((INSULT, THREAT)):
                found.append((written, token if weight else verb, (weight or self.threats[verb]) * math.exp(log_weight)))

    def score(self, text: str | None) -> float:
        """From 0 to 1; a null or empty text has no matches and scores lowest."""
        insults = threat = 0.0
        for tag, _, value in self.matches(text or ""):
            if tag.endswith(THREAT):
                threat = max(threat, value)
            else:
                insults += value
        return 1 / (1 + math.exp(MIDPOINT - min(insults + threat, 100.0)))


def features(word: str) -> list[str]:
    """The word and its stems that leave an ending."""
    return [word, *(word[:k] + "*" for k in STEM_LENGTHS if k < len(word))]


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, from whose labels nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _found_features(docs: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """``(text_key, word, feature)`` of each document's different words, all features or those given."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("text_key"), batch.column("text"), strict=True):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                rows = [(w, f) for w in words for f in features(w) if only is None or f in only]
                yield pa.RecordBatch.from_pydict({"text_key": pa.array([key.as_py()] * len(rows), pa.int64()),
                                                  "word": pa.array([w for w, _ in rows], pa.string()), "feature": pa.array([f for _, f in rows], pa.string())})

    return docs.select("text_key", "text").mapInArrow(found, "text_key long, word string, feature string")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learn insults, excuses and the weights of threats from ``labels`` (doc_id, toxic), ignoring the held-out third.

    At most ``max_labelled`` labelled documents are used, picked by a hash of
    their id. Copies of a text count once. Without toxic examples the model
    knows threats only.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    picked = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # Bounded by max_labelled rows of two numbers.
    rows = cut(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(text_key(F.col("text")).alias("text_key"), "text", "toxic").dropDuplicates(["text_key"]))
    toxic, clean = rows.where("toxic = 1"), rows.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    enough = max(MIN_DOCUMENTS, MIN_SHARE * n_toxic)
    frequent = (
        _found_features(toxic).groupBy("feature").agg(F.count_distinct("text_key").alias("n"), F.count_distinct("word").alias("endings"))
        .where((F.col("n") >= enough) & (~F.col("feature").endswith("*") | (F.col("endings") >= MIN_ENDINGS)))
    )
    # Few: each stands in a hundredth of the toxic documents or more.
    candidates = {r.feature: r.n for r in frequent.collect()}
    others = _found_features(clean, frozenset(candidates)).groupBy("feature").agg(F.count_distinct("text_key").alias("n"))
    elsewhere = {r.feature: r.n for r in others.collect()}
    rate = lambda n, of: math.log((n + 0.5) / (of + 1))
    weights = {f: rate(n, n_toxic) - rate(elsewhere.get(f, 0), n_clean) for f, n in candidates.items()}
    insults = {f: w for f, w in weights.items() if w >= MIN_WEIGHT}
    seen = _tagged_documents(rows, Model(insults, PRIOR_EXCUSES))

    def excuse(tag: str, prior: float) -> float:
        """The share of toxic documents among those with denied, or with reported, insults, drawn to the prior."""
        n, n_with = seen.get(tag, (0, 0))
        return (n_with + prior * PRIOR_DOCUMENTS) / (n + PRIOR_DOCUMENTS)

    def threat(word: str, prior: float) -> float:
        """The log-ratio of a threat's frequency in toxic and in other documents, drawn to the prior."""
        n, n_with = seen.get(f"{THREAT} {word}", (0, 0))
        return max(0.0, (n * (rate(n_with, n_toxic) - rate(n - n_with, n_clean)) + prior * PRIOR_DOCUMENTS) / (n + PRIOR_DOCUMENTS))

    return Model(insults, {t: excuse(t, p) for t, p in PRIOR_EXCUSES.items()}, {w: threat(w, p) for w, p in PRIOR_THREATS.items()})


def _tagged_documents(rows: DataFrame, model: Model) -> dict[str, tuple[int, int]]:
    """Documents, and toxic ones among them, per excuse and per harmful verb that threatens somebody without one."""

    def names(text: str) -> set[str]:
        return {f"{tag} {word}" if tag == THREAT else tag.split()[0] for tag, word, _ in model.matches(text)}

    def tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(tag, toxic.as_py()) for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True)
                     for tag in names(text.as_py() or "")]
            yield pa.RecordBatch.from_pydict({"tag": pa.array([t for t, _ in found], pa.string()), "toxic": pa.array([y for _, y in found], pa.int64())})

    counted = rows.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(tags, "tag string, toxic long").groupBy("tag").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    return {r.tag: (r.n, r.toxic) for r in counted.collect()}


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every document's whole text, a row for each row of ``docs``.

    Repeated rows are scored alike, other columns are ignored, and an empty table has no scores.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array((model.score(text.as_py()) for text in batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with whether its label was held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
