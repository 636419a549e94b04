"""Word-based language identification with backoff to character n-grams (after Jauhiainen et al., 2016).

A word found in any language profile is scored by its log frequency in each language. An out-of-vocabulary word is
scored by its longest character n-grams found in any profile. A text's score is the sum of its word scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spyhop.llm.arrays import (
    hash_rows,
    hash_strings,
    find_run_starts,
    split_words,
    spread,
    segment_sum,
    iter_text_chunks,
)
from spyhop.llm.runtime import eager_shuffle_cleanup, ship_package, map_text_batches
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize

UNDETERMINED = "und"

# Maximum number of model entries (about 25 bytes each), regardless of the number of languages and training texts.
MAX_MODEL_ENTRIES = 4_000_000

# Default log10 frequency for a word or n-gram that is missing from a language's profile.
_UNSEEN_LOG_PROB = -7.0

_WHOLE_WORD_KIND = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-frequency gains of hashed words and n-grams, relative to an unseen feature.

    Stored in CSR layout: the entries for `keys[i]` are at `offsets[i]:offsets[i + 1]` in `owners` (language indices)
    and `gains`.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    keys: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    gains: np.ndarray


def train_language_profiles(
    labelled: DataFrame,
    documents_per_language: int = 10_000,
    features_per_kind: int = 50_000,
    longest_ngram: int = 5,
) -> LanguageProfiles:
    """Train language profiles from the word and character n-gram counts in `labelled` (`text`, `lang`).

    Languages with more than `documents_per_language` texts are downsampled to about that many by text hash. Each
    language keeps its `features_per_kind` most frequent words and as many n-grams of each length, or fewer if the
    model would exceed `MAX_MODEL_ENTRIES`; features tied across the cutoff are dropped. Texts are deduplicated per
    language. Rows with a null text or language are skipped, and other columns are ignored.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.select("lang", "text").dropna()
    with eager_shuffle_cleanup(spark):
        text_counts = materialize(
            labelled.groupBy("lang").agg(
                F.count_distinct(F.xxhash64("text")).alias("texts")
            )
        )
        languages = tuple(
            row.lang for row in text_counts.orderBy(F.desc("texts"), "lang").collect()
        )
        is_sampled = F.pmod(F.xxhash64("text"), "texts") < documents_per_language
        sample = (
            join_lookup(labelled, text_counts, "lang")
            .filter(is_sampled)
            .select("lang", "text")
            .distinct()
        )
        word_counts = sample.mapInArrow(
            _count_words, "lang string, word string, n long"
        )
        word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        features = word_counts.mapInArrow(
            lambda batches: _count_features(batches, longest_ngram),
            "lang string, kind long, key long, n long",
        )
        features = materialize(
            features.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
        )
        limit = min(
            features_per_kind,
            MAX_MODEL_ENTRIES // max(1, len(languages) * (longest_ngram + 1)),
        )
        profiles = _build_profiles(
            _select_top_features(features, limit).toArrow(), languages, longest_ngram
        )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return profiles


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its probability, to `documents`.

    Texts that are null or contain no letters get `und` and 0, as do all texts if `profiles` has no languages. Ties
    are broken in favour of the language with more training texts, then by name. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten. No shuffle is needed.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                yield _predict_languages(batch[chunk], broadcast_profiles.value)

    return map_text_batches(
        documents, text, predict_batches, "lang_pred string, score double"
    )


def _extract_alphabetic_words(
    tokens: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased letter sequences in `tokens` and the index of the source token for each."""
    runs = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\p{L}\p{M}]+", " ")
    )
    has_letter = pc.match_substring_regex(runs.flatten(), r"\p{L}")
    token_indices = pc.list_parent_indices(runs).filter(has_letter).to_numpy()
    return runs.flatten().filter(has_letter).dictionary_encode(), token_indices


def _hash_features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words or their character n-grams of length `kind`. Return the hashes and their word indices."""
    if kind == _WHOLE_WORD_KIND:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    padding = " " if kind > 1 else ""
    padded = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    word_indices, positions = spread(np.maximum(lengths - kind + 1, 0))
    starts = (np.cumsum(lengths) - lengths)[word_indices] + positions
    return (
        hash_rows([code_points[starts + offset] for offset in range(kind)]).view(
            np.int64
        ),
        word_indices,
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in pc.unique(batch["lang"]):
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _group_by_language(batch):
            for chunk in iter_text_chunks(rows["text"]):
                tokens = split_words(rows["text"][chunk])
                words, token_indices = _extract_alphabetic_words(tokens.distinct)
                counts = np.bincount(
                    words.indices.to_numpy(), np.bincount(tokens.codes)[token_indices]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "word": words.dictionary,
                        "n": counts,
                    }
                )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _group_by_language(batch):
            for kind in range(longest_ngram + 1):
                keys, word_indices = _hash_features(rows["word"], kind)
                keys = pa.array(keys).dictionary_encode()
                counts = np.bincount(
                    keys.indices.to_numpy(), rows["n"].to_numpy()[word_indices]
                ).astype(np.int64)
                group_columns = {
                    "lang": pa.repeat(language, len(counts)),
                    "kind": np.full(len(counts), kind),
                }
                yield pa.record_batch(
                    {**group_columns, "key": keys.dictionary, "n": counts}
                )


def _select_top_features(features: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` most frequent features per language and kind, using a count histogram to avoid a sort."""
    window = Window.partitionBy("lang", "kind")
    histogram = features.groupBy("lang", "kind", "n").count()
    cumulative_counts = histogram.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy(F.desc("n"))),
            "total": F.sum(F.expr("n * count")).over(window),
        }
    )
    cutoffs = (
        cumulative_counts.filter(F.col("rank") <= limit)
        .groupBy("lang", "kind", "total")
        .agg(F.min("n").alias("least"))
    )
    top_features = join_lookup(features, materialize(cutoffs), ["lang", "kind"]).filter(
        "n >= least"
    )
    return top_features.select(
        "lang",
        "key",
        F.greatest(F.log10(F.expr("n / total")) - _UNSEEN_LOG_PROB, F.lit(0.0)).alias(
            "gain"
        ),
    )


def _build_profiles(
    entries: pa.Table, languages: tuple[str, ...], longest_ngram: int
) -> LanguageProfiles:
    keys = entries["key"].to_numpy()
    lang_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    sort_order = np.lexsort((lang_indices, keys))
    starts = find_run_starts(keys[sort_order])
    offsets = np.append(starts, len(keys))
    gains = entries["gain"].to_numpy().astype(np.float32)
    return LanguageProfiles(
        languages,
        longest_ngram,
        keys[sort_order[starts]],
        offsets,
        lang_indices[sort_order],
        gains[sort_order],
    )


def _compute_word_gains(words: pa.Array, profiles: LanguageProfiles) -> np.ndarray:
    """Return a language-by-word matrix of mean gains over each word's known features.

    Each word uses the first feature kind with a match, backing off from the whole word to ever shorter n-grams.
    """
    gains = np.zeros((len(profiles.languages), len(words)), np.float32)
    pending = np.arange(len(words) if len(profiles.keys) else 0)
    for kind in (_WHOLE_WORD_KIND, *range(profiles.longest_ngram, 0, -1)):
        keys, word_indices = _hash_features(words.take(pending), kind)
        key_indices = np.minimum(
            np.searchsorted(profiles.keys, keys), len(profiles.keys) - 1
        )
        is_known = profiles.keys[key_indices] == keys
        key_indices = key_indices[is_known]
        word_indices = word_indices[is_known]
        match_counts = np.bincount(word_indices, minlength=len(pending))
        feature_indices, entry_offsets = spread(
            profiles.offsets[key_indices + 1] - profiles.offsets[key_indices]
        )
        entry_indices = profiles.offsets[key_indices[feature_indices]] + entry_offsets
        word_indices = word_indices[feature_indices]
        contributions = (
            profiles.gains[entry_indices] / match_counts[word_indices]
        ).astype(np.float32)
        np.add.at(
            gains.reshape(-1),
            profiles.owners[entry_indices] * np.int64(len(words))
            + pending[word_indices],
            contributions,
        )
        pending = pending[match_counts == 0]
    return gains


def _predict_languages(texts: pa.Array, profiles: LanguageProfiles) -> dict:
    if not profiles.languages:
        return {
            "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
            "score": np.zeros(len(texts)),
        }
    tokens = split_words(texts)
    words, token_indices = _extract_alphabetic_words(tokens.distinct)

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        per_token = np.bincount(
            token_indices, per_word[words.indices.to_numpy()], len(tokens.distinct)
        )
        return segment_sum(per_token[tokens.codes], tokens.offsets)

    scores = np.array(
        [
            sum_per_text(gains)
            for gains in _compute_word_gains(words.dictionary, profiles)
        ]
    )
    has_words = sum_per_text(np.ones(len(words.dictionary))) > 0
    labels = pa.array([*profiles.languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(
            np.where(has_words, scores.argmax(axis=0), len(profiles.languages))
        ),
        "score": has_words / (10.0 ** (scores - scores.max(axis=0))).sum(axis=0),
    }
