"""Small corpora with odd rows, made up for these tests."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, part int, row string"
SYLLABLES = {"aa": ["thi", "ing", "er", "on", "ed"], "bb": ["ció", "os", "que", "ar", "men"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id, white space alone, a very long text, copies, a repeated row and ties."""
    rng = random.Random(7)
    shared = sentence(rng, "aa", 40)
    texts = [
        (1, None, None),
        (2, "", "aa"),
        (3, " \t\n", "aa"),
        (4, shared, "aa"),
        (5, f"{sentence(rng, 'aa', 30)}\n{shared} {sentence(rng, 'aa', 5)}", "aa"),
        (6, shared, "aa"),
        (6, shared, "aa"),
        (None, f"{shared} ende", "aa"),
        (7, f"  {sentence(rng, 'bb', 25)}\n\n{sentence(rng, 'bb', 25)}\t ", "bb"),
        (8, "Ü", "bb"),
        (9, "12 % <|endoftext|> don't   日本語!!! é", None),
        (10, sentence(rng, "bb", 30_000), "bb"),
        (-3, "x" * 100_000, "aa"),
    ]
    texts += [(i, sentence(rng, lang, rng.randint(1, 60)), lang) for i, lang in enumerate(["aa", "bb"] * 30, start=20)]
    return [(i, text, lang, "s", 1, "r") for i, text, lang in texts]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
