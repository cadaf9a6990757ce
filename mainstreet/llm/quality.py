"""A quality classifier that needs no hand labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates from their
agreement how far each can be trusted (Dawid and Skene, 1979), and the resulting probabilities are
the labels of a hashed linear scorer, which also judges texts on which the heuristics are silent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, when, xxhash64

from mainstreet.llm import arrays
from mainstreet.llm.frames import stored, text_or_empty, with_struct_fields
from mainstreet.llm.text_features import FEATURE_COUNT, WORD_SLOTS, Words
from mainstreet.runtime import repartition_small_input

MAX_EXAMPLES = 8_000

GOOD, ABSTAIN, BAD = 1, 0, -1


class LabellingFunction(NamedTuple):
    """Votes good if a measure is ``usual``, bad if it is not even ``tolerable``, else abstains.

    It also abstains on texts with fewer than ``min_words``, whose shares mean little.
    """

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int

    def votes(self, measures: dict[str, np.ndarray]) -> np.ndarray:
        value = measures[self.measure]
        is_usual, is_tolerable = (
            (low <= value) & (value <= high) for low, high in self[1:3]
        )
        return (GOOD * is_usual + BAD * ~is_tolerable) * (
            measures["words"] >= self.min_words
        )


# Every fault needs several labellers that see it. One or two alone would pass for unreliable.
LABELLING_FUNCTIONS = (
    LabellingFunction("plain", (0.55, 1), (0.3, 1), 20),
    LabellingFunction("with_symbol", (0, 0.05), (0, 0.25), 3),
    LabellingFunction("without_letter", (0, 0.1), (0, 0.3), 20),
    LabellingFunction("capitals", (0, 0.1), (0, 0.4), 3),
    LabellingFunction("punctuated", (0, 0.3), (0, 0.45), 12),
    LabellingFunction("doubled_sign", (0, 0.03), (0, 0.2), 3),
    LabellingFunction("sentence_end", (0.02, 0.25), (0.005, 0.5), 50),
    LabellingFunction("stop_word", (0.1, 0.7), (0.03, 0.85), 30),
    LabellingFunction("word_length", (3, 10), (2, 30), 8),
    LabellingFunction("echo", (0, 0.08), (0, 0.3), 6),
    LabellingFunction("second_echo", (0, 0.03), (0, 0.2), 6),
    LabellingFunction("same_length", (0, 0.3), (0, 0.55), 20),
    LabellingFunction("variety", (0.85, 1), (0.72, 1), 20),
    LabellingFunction("top_word", (0, 0.15), (0, 0.3), 20),
    LabellingFunction("repeated_trigram", (0, 0.25), (0, 0.7), 12),
)

# What is assumed before any votes are seen: how often a vote is right on a good and on a bad text.
# Most labellers look for one fault and miss the others. The assumption weighs as much as this
# share of the corpus, so that a corpus without junk is not divided in two all the same.
_PRIOR_ACCURACY = np.array([[0.98], [0.5]])
_PRIOR_GOOD_RATE = 0.8
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and each labeller's accuracy on good (row 0) and on bad texts."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> "LabelModel":
        """Expectation-maximisation over the distinct rows of ``votes`` and their ``counts``."""
        model = cls(_PRIOR_GOOD_RATE, np.tile(_PRIOR_ACCURACY, votes.shape[1]))
        shares = counts / max(counts.sum(), 1)
        for _ in range(iterations):
            good = shares * model.posterior(votes)
            classes = np.stack([good, shares - good])
            right = np.stack(
                [classes[0] @ (votes == GOOD), classes[1] @ (votes == BAD)]
            )
            cast = classes @ (votes != ABSTAIN)
            model = cls(
                (good.sum() + _PRIOR_WEIGHT * _PRIOR_GOOD_RATE)
                / (shares.sum() + _PRIOR_WEIGHT),
                (right + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (cast + _PRIOR_WEIGHT),
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a text with each row of votes is good."""
        prior, if_good, if_bad = self._log_odds()
        return _sigmoid(prior + (votes == GOOD) @ if_good + (votes == BAD) @ if_bad)

    def posterior_column(self, votes: Column) -> Column:
        """``posterior`` for an array column."""
        prior, *evidence = self._log_odds()
        terms = (
            when(votes[place] == GOOD, good)
            .when(votes[place] == BAD, bad)
            .otherwise(0.0)
            for place, (good, bad) in enumerate(np.column_stack(evidence).tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(float(prior)))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        on_good, on_bad = self.accuracies
        prior = np.log(self.good_share / (1 - self.good_share))
        return prior, np.log(on_good / (1 - on_bad)), np.log((1 - on_good) / on_bad)


@dataclass(frozen=True)
class QualityModel:
    """The scorer's weight for each hashed feature, its bias, and the model that labelled for it."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Learn from the ``text`` of a corpus what its junk looks like.

    The votes on all documents are counted. Only their distinct combinations are collected, which
    the number of labellers bounds. The scorer is fitted to at most ``max_examples`` distinct texts,
    half from either side of the label model's decision, chosen by hash. A corpus without words
    gives a model that accepts every text that has some.
    """

    def vote(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_slices(columns):
            measures = Words(texts).measures()
            votes = np.column_stack(
                [labeller.votes(measures) for labeller in labellers]
            )
            bounds = np.arange(len(texts) + 1) * len(labellers)
            yield arrays.to_list_array(votes.astype(np.int8).ravel(), bounds)

    texts = repartition_small_input(documents.select(text_or_empty().alias("text")))
    texts = texts.filter(col("text").rlike(r"\S")).withColumn("key", xxhash64("text"))
    voted = stored(
        texts.select("key", arrow_udf(vote, "array<tinyint>")("text").alias("votes"))
    )
    tally = voted.groupBy("votes").count().toArrow()
    patterns = (
        tally["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(labellers))
    )
    order = np.lexsort(patterns.T)
    label_model = LabelModel.fit(patterns[order], tally["count"].to_numpy()[order])

    label = label_model.posterior_column(col("votes")).alias("label")
    labelled = voted.select("key", label).distinct()
    good, bad = (
        labelled.filter(side).orderBy("key").limit(max_examples // 2)
        for side in ("label >= 0.5", "label < 0.5")
    )
    chosen = texts.join(broadcast(good.union(bad)), "key").distinct()
    features = arrow_udf(
        _extract_features, "array<struct<slot: smallint, value: float>>"
    )("text")
    examples = (
        chosen.select("key", "label", features.alias("features"))
        .toArrow()
        .sort_by("key")
    )
    return QualityModel(*_fit_scorer(examples), label_model)


def score_quality(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, and ``keep``: whether it reaches ``threshold``.

    Without a model, one is trained on these documents. The score judges form, such as symbol
    litter, shouting, keyword lists and repetition, not subject or tone. A null, empty or blank
    text scores 0. Equal texts get equal scores.
    """
    model = model or train_quality_model(documents)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_slices(columns):
            words = Words(texts)
            owners, slots, values = words.hashed()
            margins = model.bias + np.bincount(
                owners, model.weights[slots] * values, len(texts)
            )
            scores = _sigmoid(np.where(words.counts > 0, margins, -inf))
            yield arrays.to_struct_array(quality_score=scores, keep=scores >= threshold)

    scorer = arrow_udf(score, "struct<quality_score: double, keep: boolean>")
    return with_struct_fields(
        repartition_small_input(documents), scorer(text_or_empty())
    )


def _extract_features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays.iter_slices(columns):
        owners, slots, values = Words(texts).hashed()
        cells = arrays.to_struct_array(
            slot=slots.astype(np.int16), value=values.astype(np.float32)
        )
        yield arrays.to_list_array(
            cells, np.searchsorted(owners, np.arange(len(texts) + 1))
        )


def _fit_scorer(examples: pa.Table, steps: int = 80) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by AdaGrad. Spellings are shrunk harder than shapes."""
    labels = examples["label"].to_numpy()
    features = examples["features"].combine_chunks()
    owners = np.repeat(np.arange(len(labels)), features.value_lengths())
    slots, values = (part.to_numpy() for part in features.flatten().flatten())
    slots = slots.astype(np.int64)
    values = values.astype(np.float64)
    penalties = np.where(np.arange(FEATURE_COUNT + 1) < WORD_SLOTS, 1e-2, 1e-5)
    weights = np.zeros(FEATURE_COUNT + 1)
    squares = np.full(FEATURE_COUNT + 1, 1e-8) + penalties
    for _ in range(steps if len(labels) else 0):
        margins = weights[-1] + np.bincount(
            owners, weights[slots] * values, len(labels)
        )
        errors = (_sigmoid(margins) - labels) / len(labels)
        slope = np.append(
            np.bincount(slots, errors[owners] * values, FEATURE_COUNT), errors.sum()
        )
        slope += penalties * weights
        squares += slope**2
        weights -= slope / np.sqrt(squares)
    return weights[:-1], float(weights[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
