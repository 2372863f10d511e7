import zlib
from collections import Counter, defaultdict

from brinelake.llm.shards import assign_shards
from tests.llm.texts import frame, odd_texts, prose


def check(spark, rows, shards):
    got = assign_shards(frame(spark, rows), shards).collect()
    data = [(i, (t or "").encode()) for i, t in rows]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((i, len(d) + 16, zlib.crc32(d)) for i, d in data)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return sizes


def test_sizes_are_near_equal_with_a_third_of_copies(spark):
    rows = [(i, prose(1, 60) if i % 3 == 0 else prose(i, i % 90)) for i in range(3_000)]
    sizes = check(spark, rows, 7)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) < 2_000


def test_odd_rows(spark):
    check(spark, odd_texts(), 3)


def test_no_rows(spark):
    assert not check(spark, [], 3)
