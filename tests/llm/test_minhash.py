import re

import pytest
from pyspark.sql import functions as F

from brinelake.llm import minhash
from brinelake.llm.minhash import fingerprints, likeness, near_duplicates, text_key
from tests.llm.texts import frame, odd_texts, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_likeness_is_near_the_true_similarity(spark):
    rows = [(i, prose(1, 40 * i) + " " + prose(2, 400)) for i in range(12)] + odd_texts()
    prints = frame(spark, rows).select("text", fingerprints(F.col("text")).alias("print"))
    pairs = prints.crossJoin(prints.select(F.col("text").alias("other"), F.col("print").alias("other_print")))
    for r in pairs.select("text", "other", likeness(F.col("print"), F.col("other_print")).alias("near")).collect():
        a, b = shingles(r["text"]), shingles(r["other"])
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert r["near"] == 1 if a == b else abs(r["near"] - true) < 0.2


def groups(spark, rows):
    documents = frame(spark, rows)
    prints = documents.select("doc_id", text_key(F.col("text")).alias("key"), fingerprints(F.col("text")).alias("print"))
    return {tuple(r) for r in prints.join(near_duplicates(prints, documents), "key").select("doc_id", "component_id").distinct().collect()}


def expected_groups(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if (len(a & b) / len(a | b) if a | b else 1.0) >= 0.8:
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None]
    return {(rows[i][0], min(ids(g), default=None)) for i, g in enumerate(group)}


@pytest.mark.parametrize("chunk", [512, 3])
def test_near_duplicates_are_those_of_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(minhash.links_within, "__defaults__", (chunk,))
    chain = [(100 + i, " ".join(prose(5, 400).split()[12 * i : 12 * i + 200])) for i in range(12)]  # each like the next, not like the last
    copies = [(200 + i, prose(6, 300) + f" copy {i % 9}") for i in range(30)]
    related = [(300 + i, prose(7, 100) + " " + prose(50 + i, 60)) for i in range(8)]  # a shared passage is not enough
    rows = chain + copies + related + odd_texts()
    assert groups(spark, rows) == expected_groups(rows)


def test_no_documents_have_no_near_duplicates(spark):
    assert groups(spark, []) == set()
