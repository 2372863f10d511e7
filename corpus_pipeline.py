"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept, decides on them with an
operator of `brinelake.llm`, and returns them with the same columns; the last one returns
packed pieces. Between stages the rows are stored in the session's shared folder, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.llm import language_id, packing, quality, repeats, simhash
from brinelake.sources.inputs import read_input
from brinelake.storage import stored

END_OF_TEXT = 2


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the one its text is in; drop documents without a letter.

    The model learns from the languages that documents come with. If none has one, no
    document can be told, and all are kept as they are.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    told = F.struct(F.struct("*").alias("document"), language_id.language(F.col("text"), model, spark)["lang"].alias("found"))
    # Expanding a one-element array tells each language once; the filter would do it again.
    found = docs.select(F.inline(F.array(told)))
    return found.where(F.col("found") != language_id.UNKNOWN).select(F.col("document").withField("lang", F.col("found")).alias("document")).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or look unlike their language."""
    measured = stored(quality.measure(docs, docs.columns), "measured")
    return quality.judge(measured).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    A document without a doc_id stays only if no other of its group has one. Between
    documents of the same doc_id, or of none, the hash of the text decides, and of rows
    that are equal in both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select("component_id").distinct()
    return docs.join(first, key == first["component_id"], "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take strings out of the texts that the corpus holds more than once; all documents stay."""
    found = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, repeats.whole_characters(F.col("kept"))).otherwise(F.col("document.text"))
    cut = found.select("document", text.alias("left"))
    changed = F.col("document").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.when(F.col("left").eqNullSafe(F.col("document.text")), F.col("document.n_chars")).otherwise(F.length("left")))
    return cut.select(changed.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of up to 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; returns the packed pieces."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
