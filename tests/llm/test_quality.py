import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brinelake.llm.quality import COUNTS, GROUP_ENDS, common_words, judge, measure
from tests.llm.texts import frame, odd_texts, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    odd = [(50, "a b c a b c a\n\n x \n x \n#<>|"), (51, "7 % $ | 41 & 9 0 # " * 8 + " ".join(map(str, range(400)))), (52, "buy now\n" * 60)]
    rows = odd_texts() + odd + [(100 + i, prose(i, 200)) for i in range(60)]
    got = judge(measure(frame(spark, rows), ["doc_id", "text", "lang", "row"])).collect()
    assert Counter((r["document"]["doc_id"], *(r[c] for c in COUNTS)) for r in got) == Counter((i, *counts(t)) for i, t in rows)
    kept = {r["document"]["doc_id"]: r["kept"] for r in got}
    assert all(kept[100 + i] for i in range(60)) and not any(kept[i] for i in (1, 2, 3, 5, 9, 50, 51, 52))


def test_no_rows_and_no_language(spark):
    assert judge(measure(frame(spark, []), ["doc_id"])).count() == 0
    unnamed = frame(spark, [(i, prose(i, 100)) for i in range(9)]).selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert judge(measure(unnamed, ["doc_id"])).where("kept").count() == 9


def test_text_without_the_common_words_of_its_language(spark):
    # Made-up sentences: random words, of which every sixth is a common one of the language.
    def sentence(seed, common, words):
        rng = random.Random(seed)
        return " ".join(rng.choice(common) if i % 6 == 0 else word for i, word in enumerate(prose(seed, words).split()))

    languages = {"en": "the of and to in is that it was for".split(), "de": "der die und den von zu das mit sich auf".split()}
    rows = [(1000 * k + i, sentence(1000 * k + i, common, 60 + 5 * i), lang) for k, (lang, common) in enumerate(languages.items()) for i in range(60)]
    wrong = [(5000, sentence(1, languages["de"], 60), "en"), (5001, sentence(2, languages["en"], 400), "de"), (5002, prose(3, 200), "en")]
    got = judge(measure(spark.createDataFrame(rows + wrong, "doc_id long, text string, lang string"), ["doc_id"]))
    assert {r["document"]["doc_id"] for r in got.where("not kept").collect()} == {5000, 5001, 5002}


def test_common_words_of_rare_languages(spark):
    # Made-up texts: 60,000 in one language and one in each of 40 others.
    many = spark.range(60_000).selectExpr("'one two' as text", "'en' as lang")
    rare = spark.range(40).selectExpr("'three four three' as text", "concat('x', id) as lang")
    assert common_words(many.unionByName(rare)).count() == 41


def test_symbols_in_a_language_without_common_words(spark):
    # Made-up texts in which no word occurs twice.
    rows = [(i, " ".join(f"{word}{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10]}{'klmnopqrst'[i]}" for k, word in enumerate(["word"] * 100)), "x") for i in range(10)]
    rows.append((10, " ".join(f"{i}#{i * i}%" for i in range(100)), "x"))
    got = judge(measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"), ["doc_id"]))
    assert [r["document"]["doc_id"] for r in got.where("not kept").collect()] == [10]


def test_windows_whose_hashes_are_nearly_equal(spark):
    # The hashes of the words 1 to 3 and of the words 4 to 6 differ in their top 12 bits alone.
    text = " ".join(["w0 w6445 w1782 w0 w12420 w2671", *(f"x{i}" for i in range(2100))])
    assert measure(frame(spark, [(1, text)]), ["doc_id"]).first()["n_repeat_words"] == 0


def distance(counts, reference):
    """Jensen-Shannon distance of two histograms, from its definition."""
    p, q = ([n / sum(h) for n in h] for h in (counts, reference))
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    entropy = lambda shares: -sum(x * math.log2(x) for x in shares if x)
    return math.sqrt(max(0.0, entropy(middle) - (entropy(p) + entropy(q)) / 2))


def test_distances_equal_their_definition(spark):
    rng = random.Random(5)
    vocabulary = {"en": prose(1, 300).split(), "xx": prose(2, 150, "ABCdefg012.;#").split()}
    rows = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=60 + i)), lang) for i in range(40) for lang, words in vocabulary.items()]
    frame_of = lambda names, values: spark.createDataFrame(values, names)
    # Equally frequent words are ranked by their hashes.
    every = sorted({w for _, text, _ in rows for w in text.split()})
    hashes = {r[0]: r[1] for r in frame_of("word string", [(w,) for w in every]).select("word", F.xxhash64("word")).collect()}
    group = {}
    for lang in vocabulary:
        often = Counter(w for _, text, of in rows if of == lang for w in text.split())
        ranked = sorted((w for w in often if often[w] > 1), key=lambda w: (-often[w], hashes[w]))
        group[lang] = {w: sum(rank > end for end in GROUP_ENDS) for rank, w in enumerate(ranked[: GROUP_ENDS[-1]], 1)}

    def histograms(text, lang):
        kinds = Counter("small" if c.islower() else "capital" if c.isupper() else "digit" if c.isdigit() else "stop" if c in ".,;:'-" else "other" for c in text if c != " ")
        words = Counter(group[lang].get(w, len(GROUP_ENDS)) for w in text.split())
        return [kinds[k] for k in ("small", "capital", "digit", "stop", "other")], [words[g] for g in range(len(GROUP_ENDS) + 1)]

    found = {(i, lang): histograms(text, lang) for i, text, lang in rows}
    whole = {lang: [[sum(column) for column in zip(*(h[k] for (_, of), h in found.items() if of == lang))] for k in (0, 1)] for lang in vocabulary}
    got = judge(measure(frame_of("doc_id long, text string, lang string", rows), ["doc_id", "lang"])).collect()
    assert len(got) == len(rows)
    for r in got:
        _, lang = r["document"]
        classes, common = found[tuple(r["document"])]
        assert r["class_distance"] == pytest.approx(distance(classes, whole[lang][0]), abs=1e-6)
        assert r["word_distance"] == pytest.approx(distance(common, whole[lang][1]), abs=1e-6)
