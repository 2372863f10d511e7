from collections import Counter

from brinelake.llm.repeats import LENGTH, remove_repeats, whole_characters
from tests.llm.texts import frame, odd_texts, prose


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p : p + LENGTH] for d in data for p in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - LENGTH + 1):
            if seen[d[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def check(spark, rows):
    got = remove_repeats(frame(spark, rows)).select("document.doc_id", "document.text", "n_removed", "n_spans", "kept").collect()
    want = Counter((i, t, *found) for (i, t), found in zip(rows, brute([t for _, t in rows])))
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got) == want


def test_same_bytes_go_as_by_brute_force(spark):
    shared, other = prose(1, 90), prose(2, 60)
    rows = [(i, prose(100 + i, 40) + shared[i : len(shared) - i] + prose(200 + i, 30)) for i in range(12)]
    rows += [(20, other + prose(3, 50) + other), (21, other[5:]), (22, shared[: LENGTH - 1]), (23, shared[:LENGTH]), (24, "ab" * 400)]
    check(spark, rows + [(30 + i, prose(5, 70)) for i in range(3)])


def test_odd_rows(spark):
    check(spark, [(i, t if t is None else t[:6_000]) for i, t in odd_texts()])


def test_no_rows(spark):
    assert remove_repeats(frame(spark, [])).count() == 0


def test_cut_characters_are_left_out(spark):
    rows = spark.createDataFrame([(bytearray("añb".encode()[:2]),), (bytearray("añb".encode()),), (None,)], "kept binary")
    assert [r[0] for r in rows.select(whole_characters(rows["kept"])).collect()] == ["a", "añb", None]
