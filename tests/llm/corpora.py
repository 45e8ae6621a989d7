"""Small synthetic text corpora for tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï ÜNÏ 映画 🎬 no break",
    "a\x00b c",
    "x" * 3000,
    "x" * 2999 + "y",
    "same " * 70,
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ach ent ion".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words, varied enough that two texts rarely share a word trigram."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences with mixed word lengths and occasional line breaks."""
    sentences = []
    while n_words:
        words = generate_words(rng, min(n_words, rng.randint(4, 14)))
        words[1::3] = rng.choices(_SYLLABLES, k=len(words[1::3]))
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= len(words)
    return "".join(sentences).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, repetitive or numeric."""
    words = prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word + rng.choice("$#*") * 3 for word in words),
            " ".join(word for word in words[::6] for _ in range(6)),
            " ".join(str(rng.randrange(10**6)) for _ in words),
        ]
    )


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in `text` and tokenize it with the `word` regex."""
    return re.findall(word, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns with the given `names`, plus a dotted name, using a type no operator expects."""
    map_col = F.create_map(F.lit("kept"), F.lit(True))
    return df.select(
        "*", *(map_col.alias(name) for name in [*names.split(), "with.dot"])
    )
