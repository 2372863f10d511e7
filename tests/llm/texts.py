"""Made-up documents for the tests: random words, with copies and odd rows where asked."""

import random

SCHEMA = "doc_id long, text string, lang string, row string, document string"


def prose(seed: int, words: int, letters: str = "abcdefghilmnoprstu") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and very long texts, null and repeated ids, characters of many bytes."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, prose(4, 30_000)),
        (5, "a" * 5_000),
        (6, "ñandú 日本 🎉 " * 60),
        (None, prose(7, 80)),
        (None, None),
        (8, prose(8, 90)),
        (8, prose(8, 90)),
        (9, "word"),
    ]


def frame(spark, rows):
    """Documents with extra columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], SCHEMA)
