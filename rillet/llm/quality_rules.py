"""Quality rules: repetition within a document, and boilerplate lines across documents of a host.

A line is boilerplate if more documents of its host carry it than a limit
allows. Copies of one document, with or without small edits, would make all of
its lines look frequent, so each group of copies counts as one document. Copies
are found in two steps:

* Texts whose samples of word pairs agree form a group. They are nearly the same.
* Pages made from one template look alike too, but each says something of its
  own. A line is a text's own if it shares no sampled word pair with any other
  text of the group; an edited line shares most of them. Where most texts of a
  group have a line of their own, they are different documents, not copies.

Boilerplate lines are removed, and a document of which too little is left is
rejected.

Everything is built-in column functions, grouping and joins. The text is read
once per document; what is shuffled is 64-bit line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import WHITE_SPACE, WORD, cut, let, packed, text_key, unpacked
from rillet.llm.components import connected_components

#: Words in a window whose repetition within a document counts.
REPEAT_WINDOW = 5
#: A line in more documents of one host than this is boilerplate.
MAX_DOCUMENTS = 20
#: A document must keep this share of its distinct lines' characters.
MIN_KEPT_SHARE = 0.5
#: Samples of a text's word pairs, and pairs in each. Longer samples tell texts with a shared passage
#: apart more surely; more samples find copies with more edits.
SAMPLES, SAMPLE_PAIRS = 16, 16
#: Word pairs sampled of each line.
LINE_PAIRS = 4
#: Joins by line deal the rows of each line over this many keys, since one line may stand in most documents.
SPREAD = 8
#: Where the samples start, evenly spread over all 64-bit hashes.
_STARTS = [(k << 64) // SAMPLES - (1 << 63) for k in range(SAMPLES)]


def _repeated_words(words: Column) -> Column:
    """Words inside any window of five that the text holds twice or more."""
    starts = F.size(words) - REPEAT_WINDOW

    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(ordered: Column) -> Column:
            same = lambda x, j: F.get(ordered, j)["h"] == x["h"]
            twice = F.filter(ordered, lambda x, j: F.coalesce(same(x, j - 1), F.lit(False)) | F.coalesce(same(x, j + 1), F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        reach = lambda places: F.aggregate(
            F.transform(places, lambda p, j: F.least(F.coalesce(F.get(places, j + 1) - p, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
            F.lit(0), lambda total, n: total + n,
        )
        found = let(let(by_hash, repeats), reach)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), starts),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)]),
        )

    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(starts >= 1, let(hashed, covered)).otherwise(0)


def normalised_lines(text: Column) -> Column:
    """Lines in lower case with runs of white space as one space, without empty lines."""
    plain = F.regexp_replace(F.lower(text), "[\\x20\\x09\\x0B-\\x0D]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _line_key(source: Column, line: Column) -> Column:
    return F.xxhash64(F.coalesce(source, F.lit("")), line)


def _line_pairs(line: Column) -> Column:
    """The smallest hashes of a line's word pairs; an edited line keeps some of them."""
    pairs = lambda words: F.transform(words, lambda w, i: F.when(i > 0, F.xxhash64(F.get(words, i - 1), w)))
    return F.slice(F.array_compact(F.sort_array(F.array_distinct(let(F.split(line, " "), pairs)))), 1, LINE_PAIRS)


def _line_entries(source: Column, text: Column) -> Column:
    """Each distinct line's key, length and sampled word pairs."""
    return F.transform(
        F.array_distinct(normalised_lines(text)),
        lambda x: F.struct(_line_key(source, x).alias("line"), F.length(x).alias("chars"), _line_pairs(x).alias("pairs")),
    )


def _samples(words: Column) -> Column:
    """Min-hashes of a text: for each start, one hash of the word pairs whose hashes follow it, the smallest again after the largest."""
    starts = F.array(*[F.lit(s) for s in _STARTS])
    reach = SAMPLE_PAIRS + SAMPLES

    def sampled(ordered: Column) -> Column:
        pairs = lambda s: F.slice(F.array_except(F.slice(ordered, F.array_position(ordered, s).cast("int"), reach), starts), 1, SAMPLE_PAIRS)
        return F.array(*[F.xxhash64(F.lit(k), pairs(F.lit(s))) for k, s in enumerate(_STARTS)])

    pairs = lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    hashed = let(F.transform(words, lambda w: F.xxhash64(F.lower(w))), pairs)
    ordered = F.sort_array(F.array_distinct(F.concat(hashed, starts)))
    return let(let(ordered, lambda x: F.concat(x, F.slice(x, 1, reach))), sampled)


def profile(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts, samples and line entries of each document, without its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    counted = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            _samples(words).alias("samples"),
        ),
    )
    return docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.inline(F.array(counted)),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _line_entries(F.col("source"), text).alias("lines"),
    )


def _of_lines(rows: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` (text_key, line, ...) whose line is among the ``chosen`` ones, or is not (``left_anti``)."""
    part = F.pmod("text_key", F.lit(SPREAD)).alias("part")
    spread = chosen.select("line", F.explode(F.array(*[F.lit(k).cast("long") for k in range(SPREAD)])).alias("part"))
    return rows.select("*", part).join(spread, ["line", "part"], how).drop("part")


def similar_texts(texts: DataFrame) -> DataFrame:
    """``(text_key, copies_of)`` for each of the different ``texts`` (text_key, samples) that others are nearly equal to."""
    samples = texts.select("text_key", F.explode("samples").alias("sample"))
    shared = samples.groupBy("sample").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first < last")
    links = samples.join(shared, "sample").select(F.col("text_key").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("text_key"), F.col("component").alias("copies_of"))


def copy_groups(texts: DataFrame, often: DataFrame) -> DataFrame:
    """The groups of :func:`similar_texts` that are copies of one document.

    ``texts`` also has the lines; ``often`` are the lines too frequent to be anybody's own.
    """
    groups = cut(similar_texts(texts))
    lines = texts.join(groups, "text_key").select("text_key", "copies_of", F.inline("lines"))
    pairs = lambda rows: rows.select("text_key", "copies_of", "line", F.explode("pairs").alias("pair"))
    shared = pairs(lines).groupBy("copies_of", "pair").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first < last")
    rare = pairs(_of_lines(lines, often, "left_anti"))
    # Of each line: whether any of its pairs stands in another text too.
    own = (
        rare.join(shared.select("copies_of", "pair", F.lit(1).alias("found")), ["copies_of", "pair"], "left")
        .groupBy("copies_of", "text_key", "line").agg(F.max("found").alias("found")).where("found IS NULL")
        .groupBy("copies_of").agg(F.count_distinct("text_key").alias("own"))
    )
    different = groups.groupBy("copies_of").count().join(own, "copies_of").where("2 * own > count").select("copies_of")
    return groups.join(different, "copies_of", "left_anti")


def boilerplate_lines(profiles: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Keys of the lines in more than ``max_documents`` documents, a group of copies counted as one."""
    lines = profiles.select("text_key", F.inline("lines")).select("text_key", "line")
    # Groups are no more than rows, so only lines in that many rows need them.
    often = cut(lines.groupBy("line").count().where(F.col("count") > max_documents).select("line"))
    carried = cut(_of_lines(lines, often).distinct())
    # Equal texts are merged first, so that a text with very many copies does not meet in one task.
    texts = profiles.select("text_key", "samples", "lines").dropDuplicates(["text_key"])
    groups = copy_groups(cut(texts.join(carried.select("text_key").distinct(), "text_key", "left_semi")), often)
    return (
        carried.join(groups, "text_key", "left").select("line", F.coalesce("copies_of", "text_key").alias("document")).distinct()
        .groupBy("line").count().where(F.col("count") > max_documents).select("line")
    )


def judge(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """One row per document: its counts, the boilerplate it holds and whether it is kept.

    ``docs`` needs doc_id, text and source; other columns are ignored. Rows may
    share a doc_id: a row is known by doc_id and text together. A null text
    counts as empty (no words, so it is rejected); documents with a null source
    form a host of their own. An empty table gives an empty result.
    """
    counted = cut(profile(docs))
    lines = counted.select("doc_id", "text_key", F.inline("lines")).drop("pairs")
    removed = (
        _of_lines(lines, boilerplate_lines(counted, max_documents))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("line", "chars")).alias("removed"))
    )
    total = lambda entries: F.aggregate(entries, F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    c, r = counted.alias("c"), removed.alias("r")
    joined = c.join(r, F.col("c.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("c.text_key") == F.col("r.text_key")), "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    lost = F.coalesce(total(F.col("removed")), F.lit(0))
    return joined.select(
        "c.doc_id", "c.text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (total(F.col("lines")) - lost >= min_kept_share * total(F.col("lines")))).alias("kept"),
        F.coalesce(F.transform("removed", lambda x: x["line"]), F.array().cast("array<bigint>")).alias("removed_lines"),
    )


def filter_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """The documents that pass, with their boilerplate lines taken out of the text."""
    verdicts = judge(docs, max_documents, min_kept_share).where("kept").select("doc_id", "text_key", "removed_lines").dropDuplicates(["doc_id", "text_key"]).alias("v")
    rows = packed(docs, doc_id=F.col("doc_id"), text_key=text_key(F.col("text"))).alias("r")
    kept = rows.join(verdicts, F.col("r.doc_id").eqNullSafe(F.col("v.doc_id")) & (F.col("r.text_key") == F.col("v.text_key"))).select("row", "removed_lines")
    clean = lambda line: F.trim(F.regexp_replace(F.lower(line), "[\\x20\\x09\\x0B-\\x0D]+", " "))
    given = F.col("row.text")
    rest = F.filter(F.split(given, "\n"), lambda line: ~F.array_contains("removed_lines", _line_key(F.col("row.source"), clean(line))))
    return unpacked(kept, F.when(F.size("removed_lines") > 0, F.array_join(rest, "\n")).otherwise(given))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )
