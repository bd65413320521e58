"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear SVMs over hashed n-grams of one to four bytes.
The Spanish-vs-Portuguese classifier, for example, only has to learn the features that separate those two.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import (
    map_arrow_columns,
    flatten_bytes,
    lengths_to_offsets,
    sliding_window_view,
)

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. Any unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "austronesian": "id jv ms tl".split(),
}

_LETTER_PATTERN = r"\p{L}"
_NGRAM_ORDERS = (1, 2, 3, 4)
_FEATURE_BITS = 16
# Sentinel feature index for n-grams that cross into the next text. Its weight is always zero.
_NO_FEATURE = 1 << _FEATURE_BITS
# Each classifier takes 256 KiB, so this caps the model broadcast to the executors at 128 MiB.
_MAX_CLASSIFIERS = 512
_SPACE = 0x20
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class _NgramFeatures:
    """Hashed n-gram features for a batch of lowercased texts, with runs of ASCII non-letters collapsed to one space.

    Each feature vector holds n-gram counts divided by the square root of the text length, so longer texts
    provide stronger evidence.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts.cast(pa.string()))
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", lowercased, " ", "")
        )
        data = _BYTE_NORMALIZATION_TABLE[data]
        keep_mask = data != _SPACE
        keep_mask[1:] |= data[:-1] != _SPACE
        keep_mask[offsets[:-1]] = True
        self.lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        self._offsets = lengths_to_offsets(self.lengths)
        self._scales = 1 / np.sqrt(self.lengths * len(_NGRAM_ORDERS))
        self._slots = list(
            self._hashed(sliding_window_view(data[keep_mask], "<u4").copy())
        )

    def _hashed(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for order in _NGRAM_ORDERS:
            hashes = (windows & np.uint32(256**order - 1)) * np.uint32(0x9E3779B1)
            slots = (hashes >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)
            boundary_positions = (self._offsets[1:, None] - np.arange(1, order)).ravel()
            slots[boundary_positions[boundary_positions >= 0]] = _NO_FEATURE
            yield slots

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with ``weights``."""
        byte_scores = sum(weights.take(slots) for slots in self._slots)
        return (
            np.add.reduceat(byte_scores, self._offsets[:-1], dtype=np.float64)
            * self._scales
        )

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of the feature vectors, weighted by ``coefficients``."""
        byte_weights = np.repeat(coefficients * self._scales, self.lengths)
        total = sum(
            np.bincount(slots, byte_weights, _NO_FEATURE + 1) for slots in self._slots
        )
        total[_NO_FEATURE] = 0
        return total


def _fit_svm(
    texts: pa.Array, labels: np.ndarray, steps: int = 150, reg_param: float = 1e-4
) -> np.ndarray:
    """Fit a linear SVM by minimising the regularised hinge loss with Pegasos on class-balanced mini-batches."""
    rng = np.random.default_rng(0)
    class_indices = [np.flatnonzero(labels > 0), np.flatnonzero(labels < 0)]
    weights, avg_weights = np.zeros((2, _NO_FEATURE + 1))
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(indices, 128) for indices in class_indices])
        features = _NgramFeatures(texts.take(batch))
        coefficients = (
            labels[batch] * (labels[batch] * features.margins(weights) < 1) / len(batch)
        )
        weights += (features.combined(coefficients) / reg_param - weights) / step
        weights /= max(1, np.sqrt(reg_param * np.square(weights).sum()))
        avg_weights += (weights - avg_weights) * 4 / (step + 3)
    return avg_weights.astype(np.float32)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one SVM per class pair. A positive margin is a vote for the pair's first class."""

    classes: list[str]
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> OneVsOneClassifier:
        classes, class_ids = np.unique(labels, return_inverse=True)
        classifiers = {}
        for positive, negative in combinations(range(len(classes)), 2):
            pair_labels = (class_ids == positive).astype(np.int8) - (
                class_ids == negative
            )
            classifiers[positive, negative] = _fit_svm(texts, pair_labels)
        return cls(classes.tolist(), classifiers)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its confidence.

        Confidence is a logistic function of the class's minimum margin and is also used to break ties.
        """
        votes = np.zeros((len(self.classes), len(texts)))
        min_margins = np.full(votes.shape, np.inf)
        features = _NgramFeatures(texts) if self.machines else None
        for pair, weights in self.machines.items():
            margins = features.margins(weights)
            for class_id, class_margins in zip(pair, (margins, -margins)):
                votes[class_id] += class_margins > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], class_margins)
        confidence = (1 + np.tanh(min_margins)) / 2
        predicted_ids = np.argmax(2 * votes + confidence, axis=0)
        return (
            np.array(self.classes, object)[predicted_ids],
            confidence[predicted_ids, np.arange(len(texts))],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and score, the product of the family and language confidences."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
        ).to_numpy()
        if len(valid_rows) and self.languages:
            families, scores[valid_rows] = self.families.predict(texts.take(valid_rows))
            for family in set(families):
                family_rows = valid_rows[families == family]
                labels[family_rows], confidence = self.languages[family].predict(
                    texts.take(family_rows)
                )
                scores[family_rows] *= confidence
        return pa.array(labels, pa.string()), scores


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 2000,
    snippets_per_row: int = 8,
    snippet_chars: int = 32,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns. Rows with a null label or no letters are ignored.

    The training sample is capped at ``rows_per_language`` distinct texts per language, selected by hash. Each
    text contributes ``snippets_per_row`` evenly spaced snippets of ``snippet_chars`` characters. Short snippets
    are the hard examples, so they give a better decision boundary than full texts. Row order and duplicates
    do not affect the result. Raises ``ValueError`` if the labels would require more than 512 classifiers.
    """
    valid_df = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(_MAX_CLASSIFIERS)
    )
    known_families = {
        lang: family
        for family, family_langs in families.items()
        for lang in family_langs
    }
    family_by_lang = {lang: known_families.get(lang, f"only {lang}") for lang in counts}
    _, family_sizes = np.unique(list(family_by_lang.values()), return_counts=True)
    if (
        sum(size * (size - 1) // 2 for size in (len(family_sizes), *family_sizes))
        > _MAX_CLASSIFIERS
    ):
        raise ValueError(
            "there are too many languages for these families; group them more evenly"
        )

    snippets = _sample_training_data(
        valid_df, counts, rows_per_language, snippets_per_row, snippet_chars
    )
    texts = snippets["snippet"].combine_chunks()
    langs = snippets["lang"].to_numpy()
    family_labels = np.array([family_by_lang[lang] for lang in langs], object)
    classifiers_by_family = {
        family: OneVsOneClassifier.fit(
            texts.filter(family_labels == family), langs[family_labels == family]
        )
        for family in sorted(set(family_labels))
    }
    return LanguageModel(
        OneVsOneClassifier.fit(texts, family_labels), classifiers_by_family
    )


def _sample_training_data(
    df: DataFrame, counts: Mapping[str, int], n_rows: int, n_snippets: int, n_chars: int
) -> pa.Table:
    """Sample training snippets, downsampling each language to about ``2 * n_rows`` in the scan so ranking is cheap."""
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts.items()
            for item in (lang, 2 * n_rows / count)
        )
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(n_snippets - 1)),
        lambda i: F.length("text") * (i / n_snippets),
    )
    snippets = F.transform(
        starts,
        lambda start: F.substr(F.col("text"), start.cast("int") + 1, F.lit(n_chars)),
    )
    downsampled = df.filter(
        sample_key <= fractions.cast("map<string, double>")[F.col("lang")]
    )
    deduplicated = downsampled.select(
        "lang", sample_key.alias("draw"), snippets.alias("snippets")
    ).distinct()
    ranked = deduplicated.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = ranked.filter(F.col("rank") <= n_rows).select(
        "lang", F.explode("snippets").alias("snippet")
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("snippet", "ascending")])


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    Exact ties are broken alphabetically. Null ids and duplicate rows pass through, and empty input gives
    empty output. The two output columns replace any ``keep`` columns with the same names.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return map_arrow_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        keep,
        slice_size=256 << 10,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    Texts that are null, empty or have no letters are dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    packed = docs.select("text", F.struct("*").alias("row"))
    scored = identify_languages(packed, model, keep=["row"])
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
