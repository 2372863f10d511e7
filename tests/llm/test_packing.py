import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from brinelake.llm.packing import STEP_TOKENS, TIERS, pack
from tests.llm.texts import frame, odd_texts, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_lies_in_one_piece(spark):
    extra = [(200, "It's 12.5 İstanbul, Straße. <|endoftext|> ΑΣ"), (201, "É" * 50 + " don't  stop.")]
    rows = [(i, t) for i, t in odd_texts() if i not in (None, 8)] + [(300 + i, prose(i, 7 * i)) for i in range(120)] + extra
    pieces, sequences, groups = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in pack(frame(spark, rows).repartition(2), VOCABULARY, 2).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"], r["sequence_size"]].append((r["offset"], r["length"]))
        groups[r["step_group"]] += r["length"]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in rows:
        assert [t for _, ids in sorted(pieces[i]) for t in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for (_, size), parts in sequences.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] == size and size <= TIERS[-1] and size & size - 1 == 0
    assert max(groups.values()) <= STEP_TOKENS


def test_null_and_repeated_ids(spark):
    assert pack(frame(spark, [(None, None), (None, "a"), (1, "a"), (1, "a")]), VOCABULARY, 2).agg({"length": "sum"}).first()[0] == 7
    assert pack(frame(spark, []), VOCABULARY, 2).count() == 0
