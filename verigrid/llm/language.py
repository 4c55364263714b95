"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle 1994).

A profile lists the most frequent n-grams of one to three characters by descending frequency, with ties
broken by code point. N-grams are extracted from lowercased runs of letters, padded with a space on each side.
"""

import sys
import warnings
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verigrid.llm import arrays
from verigrid.llm.corpus import (
    alias_passthrough_columns,
    restore_columns,
    to_utf8_bytes,
)

UNDETERMINED_LANG = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Limits the number of profiles, since they are collected to the driver and broadcast.
MAX_LANGUAGES = 2000

_MULTIPLE_LANG = "mul"
_CHUNK_CHARS = 1 << 18
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, most_languages: int = MAX_LANGUAGES
) -> dict[str, list[str]]:
    """Build a profile of the top `size` n-grams for each `lang`, counted across all its texts.

    Rows with a null `lang` or no letters are ignored, and duplicate rows count each time. Empty input returns
    no profiles. Profiles are collected to the driver, so exceeding `most_languages` raises a ValueError.
    """

    def count_ngrams_by_lang(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        for batch in arrays.slice_batches(batches, n_bytes=8 << 20):
            texts_by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang.setdefault(lang, []).append(text)
            for lang, texts in texts_by_lang.items():
                ngrams, counts = _count_ngrams(b" ".join(texts), letter_table)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), to_utf8_bytes()
    ).where(F.isnotnull("lang"))
    counts = labelled.mapInArrow(
        count_ngrams_by_lang, "lang string, gram long, n long"
    ).groupBy("lang", "gram")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = (
        counts.agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= size)
    )
    top_ngrams = (
        ranked.orderBy("lang", "rank").limit(most_languages * size + 1).toArrow()
    )
    profiles: dict[str, list[str]] = {}
    for lang, ngram in zip(
        top_ngrams["lang"].to_pylist(), top_ngrams["gram"].to_pylist()
    ):
        profiles.setdefault(lang, []).append(_decode_ngram(ngram))
    if len(profiles) > most_languages:
        raise ValueError(
            f"lang has more than {most_languages} values; raise most_languages if that is right"
        )
    return profiles


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Return each row's `doc_id`, nearest language (`lang_pred`) and a `score` from 0 to 1.

    The out-of-place distance sums the rank differences between the full text's top `size` n-grams and
    a language's profile. The penalty for a missing n-gram is the length of the longest profile. The
    score is 1 - distance / maximum distance. Ties are broken by language name. Returns `und` and 0
    if the text is null or has no letters, or if there are no profiles.
    """
    return _with_language(docs.select("doc_id", "text"), profiles, size, ["doc_id"])


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = 0.05,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that `identify_language` assigns to `languages` (default: any) with score >= `min_score`.

    If there are no profiles because no text was labelled, warn and fall back to a single profile of the whole corpus,
    dropping only texts that do not resemble it. Passing `languages` in that case raises a ValueError.
    """
    if not profiles.keys() - {UNDETERMINED_LANG}:
        if languages is not None:
            raise ValueError(
                "no text is labelled with a language, so none can be chosen"
            )
        warnings.warn(
            "no text is labelled with a language; keeping those that resemble the corpus",
            stacklevel=2,
        )
        profiles = learn_profiles(
            docs.select("text", F.lit(_MULTIPLE_LANG).alias("lang"))
        )
    rows = alias_passthrough_columns(docs)
    predictions = _with_language(rows, profiles, DOCUMENT_PROFILE_SIZE, rows.columns)
    allowed_languages = [
        lang
        for lang in (profiles if languages is None else languages)
        if lang != UNDETERMINED_LANG
    ]
    return restore_columns(
        predictions.where(
            F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
        ),
        docs,
    )


def _with_language(
    rows: DataFrame, profiles: Profiles, size: int, passthrough_columns: list[str]
) -> DataFrame:
    languages = sorted(profiles)
    penalty = max([size, *map(len, profiles.values())])
    inverted_index = rows.sparkSession.sparkContext.broadcast(
        _build_inverted_index([profiles[lang] for lang in languages])
    )

    def predict_language(
        text: bytes | None, letter_table: np.ndarray
    ) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text or b"", letter_table)
        if not len(ngrams) or not languages:
            return UNDETERMINED_LANG, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        indexed_ngrams, language_ids, ranks = inverted_index.value
        starts = np.searchsorted(indexed_ngrams, profile)
        n_languages = np.searchsorted(indexed_ngrams, profile, "right") - starts
        matches = arrays.ranges(starts, n_languages)
        rank_distances = np.abs(
            ranks[matches] - np.repeat(np.arange(len(profile)), n_languages)
        )
        raw_scores = np.bincount(
            language_ids[matches], penalty - rank_distances, len(languages)
        )
        return languages[raw_scores.argmax()], raw_scores.max() / (
            penalty * len(profile)
        )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        for batch in arrays.slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            labels, scores = zip(
                *(predict_language(text, letter_table) for text in texts)
            )
            columns = [
                *batch.select(passthrough_columns).columns,
                pa.array(labels),
                pa.array(scores, pa.float64()),
            ]
            yield pa.record_batch(columns, [*passthrough_columns, "lang_pred", "score"])

    prediction_schema = StructType.fromDDL("lang_pred string, score double")
    return rows.mapInArrow(
        predict_batches,
        StructType([*rows.select(passthrough_columns).schema, *prediction_schema]),
    )


def _build_inverted_index(profiles: Sequence[Sequence[str]]) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of encoded n-gram, profile index and rank within the profile, sorted by n-gram."""
    entries = sorted(
        (_encode_ngram(ngram), language_id, rank)
        for language_id, profile in enumerate(profiles)
        for rank, ngram in enumerate(profile)
    )
    return tuple(np.array(entries, np.int64).reshape(-1, 3).T.copy())


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, _SPACE_CODE_POINT
    )


def _count_ngrams(
    text: bytes, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full text's distinct n-grams, integer-encoded and sorted, with their counts."""
    padded = f" {text.decode(errors='replace').lower()}  "
    ngrams = counts = np.zeros(0, np.int64)
    for start in range(0, len(padded) - 2, _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + 2].encode("utf-32-le")
        code_points = letter_table.take(np.frombuffer(chunk, np.uint32)).astype(
            np.int64
        )
        unigrams = code_points[:-2] << 2 * _CODE_POINT_BITS
        bigrams = unigrams | code_points[1:-1] << _CODE_POINT_BITS
        first_is_letter = code_points[:-2] != _SPACE_CODE_POINT
        second_is_letter = code_points[1:-1] != _SPACE_CODE_POINT
        new_ngrams = np.concatenate(
            [
                unigrams[first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                (bigrams | code_points[2:])[second_is_letter],
            ]
        )
        new_ngrams, new_counts = np.unique(new_ngrams, return_counts=True)
        if start:
            new_ngrams, inverse = np.unique(
                np.concatenate([ngrams, new_ngrams]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        ngrams, counts = new_ngrams, new_counts
    return ngrams, counts


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * (2 - position)
        for position, char in enumerate(ngram)
    )


def _decode_ngram(encoded: int) -> str:
    return "".join(
        chr(encoded >> _CODE_POINT_BITS * position & 2**_CODE_POINT_BITS - 1)
        for position in (2, 1, 0)
    ).rstrip("\0")
