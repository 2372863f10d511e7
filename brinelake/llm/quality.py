"""Quality rules for documents, in Spark's own functions alone.

A document must pass two plain rules (enough words, not mostly repetition) and look like
its language: the shares of its character classes and of the language's commonest words
must lie near those of all the language's documents, measured by Jensen-Shannon distance.
Common words are counted in groups by rank. A few groups have steady shares even in short
texts, while a text that lacks the words, as one in another language does, lies far off.
Texts too short for stable shares are not held to the distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinelake.sources.inputs import read_input
from brinelake.storage import stored

SYMBOLS = "#*$%&|<>"
#: The last rank of each group of common words.
GROUP_ENDS = (4, 12, 100)
SLOTS = 64
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A text must have so many words to be held to the distances below.
MIN_WORDS_TO_COMPARE = 50
MAX_CLASS_DISTANCE = 0.28
#: For long texts. Shares of fewer words vary more, so the square grows by WORD_NOISE / n_words.
MAX_WORD_DISTANCE = 0.2
WORD_NOISE = 1.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _sum(values: Column, of_what: str) -> Column:
    return F.aggregate(values, F.lit(0).cast(of_what), lambda a, b: a + b)


def _slot(word: Column) -> Column:
    return word.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def common_words(documents: DataFrame) -> DataFrame:
    """The commonest words of each language: lang, slots (array of maps from hash to group).

    The last bits of a word's hash name its slot, so a look-up compares one or two words.
    All documents count, so that rare languages have their words too. Ties go to the
    smaller hash. A language without a word that occurs twice has no row.
    """
    words = documents.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    counts = words.groupBy("lang", F.xxhash64("word").alias("word")).count().where("count > 1")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= GROUP_ENDS[-1])
    group = sum((F.col("rank") > end).cast("int") for end in GROUP_ENDS)
    listed = ranked.groupBy("lang").agg(F.collect_list(F.struct("word", group.alias("group"))).alias("listed"))
    in_slot = lambda slot: F.filter("listed", lambda entry: _slot(entry["word"]) == slot)
    return listed.select("lang", F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda slot: F.map_from_entries(in_slot(slot))).alias("slots"))


def measure(documents: DataFrame, carried: list[str]) -> DataFrame:
    """The counts `COUNTS` of each document, beside a struct `document` of its carried columns.

    A null text counts as an empty one. A word is repeated if it lies in a run of three
    words that the text has twice or more. A line is a duplicate if it has a word and
    equals an earlier line. `classes` counts characters: small letters, capitals, digits,
    stops, others. `common` counts each group of the language's common words, and the rest last.
    """
    languages = common_words(documents).withColumnRenamed("lang", "known")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    after = lambda name: F.slice(name, 2, F.greatest(F.size(name), F.lit(1)))
    rows = (
        documents.select(F.struct(*carried).alias("document"), "text", "lang")
        .join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("known")), "left")
        .withColumn("words", _words(F.col("text")))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumns(
            {
                "groups": F.filter(F.transform("hashes", lambda word: F.get("slots", _slot(word))[word]), lambda group: group.isNotNull()),
                "letters": F.length(F.array_join("words", "")),
                "lines": lines,
                # What is neither a small letter nor white space: a few characters in a hundred.
                "marks": F.regexp_replace(F.coalesce("text", F.lit("")), r"[\p{Ll}\s]+", ""),
            }
        )
        .withColumn("second", after("hashes"))
        # Sorting by hash, then place, brings equal windows together.
        .withColumn(
            "windows",
            F.sort_array(
                F.transform(
                    F.slice(F.arrays_zip("hashes", "second", after("second")), 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
                    lambda window, i: F.struct(F.xxhash64(window).alias("hash"), i.alias("place")),
                )
            ),
        )
        .withColumn("pairs", F.arrays_zip(F.col("windows").alias("a"), after("windows").alias("b")))
        .withColumn("same", F.filter("pairs", lambda pair: pair["a"]["hash"] == pair["b"]["hash"]))
        .withColumn("repeated", F.sort_array(F.array_distinct(F.flatten(F.transform("same", lambda pair: F.array(pair["a"]["place"], pair["b"]["place"]))))))
    )
    covered = F.transform(F.arrays_zip(F.col("repeated").alias("a"), after("repeated").alias("b")), lambda pair: F.least(F.lit(3), pair["b"] - pair["a"]))
    marks = F.length("marks")
    kinds = [F.length(F.regexp_replace("marks", pattern, "")) for pattern in (r"\P{Lu}+", r"\P{Nd}+", r"[^.,;:'-]+")]
    often = [F.size("groups") - F.size(F.array_remove("groups", group)) for group in range(len(GROUP_ENDS))]
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("letters"),
        "n_symbols": marks - F.length(F.translate("marks", SYMBOLS, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _sum(covered, "bigint"),
    }
    return rows.select(
        "document",
        "lang",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.array(F.col("letters") - marks, *kinds, marks - sum(kinds)).alias("classes"),
        F.array(*often, F.size("hashes") - F.size("groups")).alias("common"),
    )


def _distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of the shares that two arrays of counts give."""
    total, whole = _sum(F.col(counts), "double"), _sum(F.col(reference), "double")
    shares = F.zip_with(counts, reference, lambda p, q: F.struct((p / total).alias("p"), (q / whole).alias("q")))

    def part(pair: Column) -> Column:
        middle = (pair["p"] + pair["q"]) / 2
        return sum(F.when(pair[x] > 0, pair[x] * F.log2(pair[x] / middle)).otherwise(0.0) for x in "pq") / 2

    return F.sqrt(F.greatest(F.lit(0.0), _sum(F.transform(shares, part), "double")))


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed, class_distance, word_distance and kept to measured documents.

    The references are sums over all documents of a language; documents without a
    language are a group like any other. A distance is null where a text has no words.
    """
    sums = lambda name, size: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size)))
    references = measured.groupBy(F.col("lang").alias("known")).agg(
        sums("classes", 5).alias("all_classes"), sums("common", len(GROUP_ENDS) + 1).alias("all_common")
    )
    enough = F.col("n_words") >= MIN_WORDS_TO_COMPARE
    most = F.sqrt(MAX_WORD_DISTANCE**2 + WORD_NOISE / F.col("n_words"))
    unlike = (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > most)
    return (
        measured.join(references, F.col("lang").eqNullSafe(F.col("known")), "left")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("class_distance", F.when(F.col("n_words") > 0, _distance("classes", "all_classes")))
        .withColumn("word_distance", F.when(F.col("n_words") > 0, _distance("common", "all_common")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(enough & unlike, F.lit(False)))
        .drop("known", "all_classes", "all_common", "classes", "common", "lang")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of every document."""
    measured = stored(measure(read_input(spark, folder, "documents"), ["doc_id"]), "measured")
    return judge(measured).select("document.doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")
