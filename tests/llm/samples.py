"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key block bucket shard slot size digest component score lang_pred line line_no left new_lines n_near "
    "spans start hits n_words n_hit earlier place range carried_0 wanted host path shared vector"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and very long texts; null, extreme and duplicate ids; and a duplicate row."""
    duplicate_text = generate_text(901, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (9004, "12 -- 34"),
        (9005, "Ünï çödé 日本語 😀\r\nend\0"),
        (None, generate_text(902, 30)),
        (None, None),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, generate_text(903, 25)),
        (-(2**63), generate_text(904, 25)),
        (2**63 - 1, generate_text(904, 25)),
        (9007, generate_text(905, 200_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names conflict with the operators' internal columns."""
    conflicting_cols = [
        F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]
    ]
    return (
        spark.createDataFrame(rows, schema).coalesce(3).select("*", *conflicting_cols)
    )


def sort_by_id(rows: Sequence[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows in the same order as `tests.compare.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
