"""Small document tables for the tests, odd rows included. All texts are made up for the tests."""

import random

SYLLABLES = "ka lo mi ren tu vas po del qui zor an bi".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, hash long, words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts, lang="en", source="a"):
    """A table with extra columns whose names operators also use inside."""
    rows = [(i if not isinstance(t, tuple) else t[0], t if not isinstance(t, tuple) else t[1]) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        [(i, t, lang, source, len(t or ""), "k", 1, "w") for i, t in rows], SCHEMA).repartition(3)


def odd_texts(rng: random.Random):
    """Null, empty, blank, one word, repeated rows, a long text, and unusual characters."""
    same = sentence(rng, 60)
    return [None, "", " \n\t ", "word", same, same, (5, same), (None, same), sentence(rng, 20000),
            "Ünïcode — “quotes” 数据 é   x\x1fy <|endoftext|> it's 42%", "a\n\nb\n" * 50]
