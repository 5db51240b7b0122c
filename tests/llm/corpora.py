"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names the operators use internally, added with different values and types to test
# for name collisions.
CONFLICTING_COLUMNS = [
    "partition",
    "version",
    "block",
    "kind",
    "plain",
    "row",
    "size",
    "origin",
    "words",
]
CONFLICTING_COLUMNS += [
    "suspect",
    "fingerprint",
    "kept",
    "score",
    "spans",
    "trusted",
    "odd name.x",
]

_SYLLABLES = "an be ci do eu fa gü hé il jo ka lu mi ño or pa qu ri st th".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words with skewed frequencies, split into sentences and lines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    )
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in words).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), tokenize(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            _SYLLABLES, k=rng.randint(0, 1)
        )
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize((text or "").encode().lower().decode())


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, empty and long texts, unusual characters and duplicates.

    The duplicates include exact and near-duplicate texts as well as fully repeated rows.
    """
    base = generate_text(1, 150)
    passage = generate_text(2, 40)
    texts = [
        None,
        "",
        " ",
        " \n\t\x0b\x0c\r ",
        "one",
        "One",
        " one  ",
        "a b c",
        "a\tb\nc",
        "A B C",
    ]
    texts += ["É é İ \u212a 😀 漢字 \x00 a\u00a0b \u2003 c\u0085 \u3000 d"]
    texts += ["it's <|endoftext|> o'clock"]
    texts += [
        "x" * 5_000,
        "x" * 4_999 + "y",
        "la " * 400,
        generate_text(3, 30_000),
        generate_text(3, 20_000),
    ]
    texts += [base, base, base.replace(" ", "  "), base.upper()]
    texts += [apply_random_edits(base, seed, seed % 7) for seed in range(30)]
    texts += [
        f"{generate_text(100 + n, 30 + n)} {passage} {generate_text(200 + n, n)}"
        for n in range(15)
    ]
    texts += [generate_text(300 + n, 10 * n) for n in range(25)]
    ids = random.Random(0).sample(range(-50, 1_000), len(texts) - 1) + [1 << 62]
    rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        (2_000, generate_text(4, 80)),
        (2_000, generate_text(4, 80)),
        (None, base),
        (None, None),
    ]


def normalize_rows(rows: Iterable[Row]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def create_documents_df(
    spark: SparkSession, rows: list[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with a nullable source and conflicting column names."""
    sources = [[None, "b", "a", "É", "a"][(doc_id or 0) % 5] for doc_id, _ in rows]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "source": pa.array(sources, pa.string()),
        }
        | {
            name: pa.array([[name]] * len(rows), pa.list_(pa.string()))
            for name in CONFLICTING_COLUMNS
        }
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()))
