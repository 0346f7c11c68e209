"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = [
    "th",
    "er",
    "an",
    "on",
    "re",
    "in",
    "ed",
    "ou",
    "tion",
    "ly",
    "é",
    "ß",
    "ñ",
]

# Edge cases: null, empty, whitespace only, non-Latin scripts, NUL bytes, and a single long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "\n\nword\n\n",
    "日本語 のテキスト 😀😀",
    "a\x00b \x00",
    "x" * 3000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "bucket",
    "records",
    "size",
    "spans",
    "rate",
    "address",
    "slot",
    "score",
    "digest",
    "a.b c",
]


def prose(rng: random.Random, words: int) -> str:
    def make_word():
        syllables = rng.choices(SYLLABLES, k=rng.randint(1, 4))
        return "".join(syllables + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1]))

    return "".join(make_word() for _ in range(words)).strip()


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text by uppercasing prose or inserting symbols or table separators."""
    corrupt = rng.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: word + rng.choice("#$%") * 3,
            "{} |".format,
        ]
    )
    return " ".join(map(corrupt, prose(rng, words).split()))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly delete, replace or insert words. New words come from a small set so that copies can share an edit."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = (
            rng.choice([[], ["foo"], ["bar", words[pos]]]) if len(words) > 1 else words
        )
    return " ".join(words)


def with_copies(seed: int, originals: int = 40) -> list[str | None]:
    """Generate texts with exact, near and transitive duplicates, one large cluster, and shared passages."""
    rng = random.Random(seed)
    passages = [prose(rng, rng.randint(6, 40)) for _ in range(4)]
    texts = [
        " ".join(
            [prose(rng, rng.randint(1, 90)), *rng.sample(passages, rng.randint(0, 2))]
        )
        for _ in range(originals)
    ]
    for _ in range(2 * originals):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    cluster_centre = prose(rng, 60)
    texts += [
        apply_random_edits(rng, cluster_centre, rng.randint(0, 3))
        for _ in range(2 * originals)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one  two",
        "ÉCOLE",
        "école",
        "ab" * 200,
        "ab" * 170 + "c" + "ab" * 30,
    ]
    rng.shuffle(texts)
    return texts


def make_labelled_corpus(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate clean, corrupted and partly corrupted texts with their quality labels."""
    rng = random.Random(seed)
    factories = [
        (1, lambda: prose(rng, rng.randint(60, 500))),
        (1, lambda: prose(rng, rng.randint(60, 150))),
        (0, lambda: junk(rng, rng.randint(60, 300))),
        (
            0,
            lambda: " ".join(
                [
                    prose(rng, rng.randint(30, 150)),
                    junk(rng, 100),
                    prose(rng, rng.randint(30, 150)),
                ]
            ),
        ),
    ]
    sampled = rng.choices(factories, k=count)
    return [make_text() for _, make_text in sampled], [label for label, _ in sampled]


def documents(spark, texts, ids=None, partitions=3, **columns):
    """Create a DataFrame of the texts, with ``doc_id`` numbered from 0 unless ids are given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df, *columns):
    """Collect a dict from ``doc_id`` to the given column's value, or to a tuple if several columns are given."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in df.select("doc_id", *columns).collect()
    }
