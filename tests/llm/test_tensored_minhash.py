import random
import re

import numpy as np
import pyarrow as pa
import pytest

from brinelake.llm import tensored_minhash
from tests.llm.texts import frame, odd_texts, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def expected(rows):
    """Every pair of documents compared on their full sets."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None]
    return sorted(((rows[i][0], len(sets[i]), min(ids(g), default=None)) for i, g in enumerate(group)), key=str)


@pytest.mark.parametrize("cell", [1 << 20, 200])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(tensored_minhash, "CELL", cell)
    chain = [(100 + i, " ".join(prose(5, 400).split()[12 * i : 12 * i + 200])) for i in range(12)]  # each like the next, not like the last
    copies = [(200 + i, prose(6, 300) + f" copy {i % 9}") for i in range(30)]
    related = [(300 + i, prose(7, 150) + " " + prose(50 + i % 6, 20 + 3 * i)) for i in range(24)]  # between half and nearly all in common
    rows = chain + copies + related + odd_texts() + [(400, prose(6, 300).upper()), (401, "One two"), (402, "one TWO")]
    random.Random(3).shuffle(rows)
    found = tensored_minhash.near_duplicates(frame(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_no_documents_give_no_rows(spark):
    assert tensored_minhash.near_duplicates(frame(spark, [])).collect() == []


def test_sets_at_the_limit_are_similar():
    values = np.arange(100, dtype=np.uint64)
    as_bytes = [values[:n].tobytes() for n in (100, 80, 79)]
    rows, columns = tensored_minhash.similar_pairs(as_bytes[:1], as_bytes)
    assert rows.tolist() == [0, 0] and columns.tolist() == [0, 1]


def test_part_of_an_array_has_the_same_sets():
    texts = pa.array(["Ñandú é " * 9, "Été à São Paulo", None, "", "ÀB c"])
    whole, part = tensored_minhash.shingle_sets(texts), tensored_minhash.shingle_sets(texts.slice(1))
    assert part.hashes.tolist() == whole.hashes[whole.starts[1] :].tolist() and np.diff(part.starts).tolist() == [1, 0, 0, 1]
