"""Small synthetic text corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

SYLLABLES = "an be co di el fa gu hi in jo ka lé mo nü or pa qui ra st th".split()
COMMON_WORDS = "the of and to a in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "\x00\x01 nul\x00inside \x1c\x1f",
    "no\xa0break em　wide\x85next line",
    "İSTANBUL Kelvin STRASSE ΟΔΟΣ é ́alone",
    "😀😀 emoji 𝒳 astral 日本語のテキスト",
    "It's <|endoftext|> or <|ENDOFTEXT|>, we'll see!!! 'tis x'sy",
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words, with occasional line breaks between sentences."""
    parts, starts_sentence = [], True
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        parts.append(word.title() if starts_sentence else word)
        starts_sentence = rng.random() < 0.1
        parts.append(rng.choice([". ", ". ", ".\n"]) if starts_sentence else " ")
    return "".join(parts).strip()


def generate_repetitive_rows(
    seed: int, count: int = 120
) -> list[tuple[int, str | None]]:
    """Generate exact and near duplicates, shared passages, periodic texts and edge cases with random IDs."""
    rng = random.Random(seed)
    passages = [
        generate_prose(rng, num_words) for num_words in (9, 15, 19, 20, 21, 30, 70)
    ]
    texts = []
    for _ in range(count):
        parts = [generate_prose(rng, rng.randint(0, 40)) for _ in range(2)]
        parts += rng.sample(passages, rng.randint(0, 2))
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    for text in rng.sample(texts, count // 4):
        pos = rng.randint(0, len(text))
        texts += [text, text[:pos] + rng.choice("éèx ") + text[pos + 1 :]]
    texts += ["a" * 101, "b" * 150, "ab" * 400, "spam " * 45, "x" * 100]
    texts += [f"{generate_prose(rng, 25)} " * 3, *EDGE_CASE_TEXTS]
    ids = rng.sample(range(-50, 10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))
