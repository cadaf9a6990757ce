"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each token has one active feature per template, so ``features`` is a matrix of feature ids with one
row per template and one column per token. Sequences are concatenated and delimited by ``offsets``.
Computation is vectorized across sequences, one timestep at a time.
"""

from dataclasses import dataclass

import numpy as np

from mainstreet.llm.arrays import lengths_to_offsets, is_group_start, concat_ranges

_TOKENS_PER_BATCH = 1 << 14
# Longer sequences are decoded individually in float64 so cumulative scores don't lose precision.
_LONGEST_IN_BATCH = 1_024
_SEQUENCES_PER_UPDATE = 64
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Crf:
    """CRF with emission ``weights[feature, tag]`` and transition scores ``moves[tag, next tag]``.

    The last row of ``moves`` holds the start transitions.
    """

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        feature_count: int,
        transition_mask: np.ndarray,
        epochs: int = 6,
    ) -> "Crf":
        """Maximize the likelihood of ``tags`` with AdaGrad, constrained by ``transition_mask``."""
        weights = np.zeros((feature_count, transition_mask.shape[1]))
        transitions = np.where(transition_mask, 0, -np.inf)
        weight_sq_sum = np.ones_like(weights)
        transition_sq_sum = np.ones_like(transitions)
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        for _ in range(epochs):
            order = rng.permutation(len(lengths))
            for start in range(0, len(order), _SEQUENCES_PER_UPDATE):
                batch = order[start : start + _SEQUENCES_PER_UPDATE]
                tokens = concat_ranges(offsets[batch], lengths[batch])
                active_ids, local_features = np.unique(
                    features[:, tokens], return_inverse=True
                )
                weight_grad, transition_grad = cls(
                    weights[active_ids], transitions
                ).gradient(
                    local_features, tags[tokens], lengths_to_offsets(lengths[batch])
                )
                weight_sq_sum[active_ids] += weight_grad**2
                transition_sq_sum += transition_grad**2
                weights[active_ids] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum[active_ids])
                )
                transitions += (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_sum)
                )
        return cls(weights.astype(np.float32), transitions.astype(np.float32))

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts, using forward-backward."""
        emissions = self._scores(features)
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        transitions = np.exp(self.moves)
        steps = _get_timestep_indices(offsets)
        forward = np.empty_like(potentials)
        backward = np.ones_like(potentials)
        for step, tokens in enumerate(steps):
            alpha = potentials[tokens] * (
                forward[tokens - 1] @ transitions[:-1] if step else transitions[-1]
            )
            forward[tokens] = alpha / alpha.sum(axis=1, keepdims=True)
        transition_grad = np.zeros_like(transitions)
        for tokens in reversed(steps[1:]):
            weighted_beta = potentials[tokens] * backward[tokens]
            prev_beta = weighted_beta @ transitions[:-1].T
            normalizer = (forward[tokens - 1] * prev_beta).sum(axis=1, keepdims=True)
            backward[tokens - 1] = prev_beta / normalizer
            transition_grad[:-1] -= transitions[:-1] * (
                forward[tokens - 1].T @ (weighted_beta / normalizer)
            )

        residuals = -forward * backward
        transition_grad[-1] = residuals[offsets[:-1]].sum(axis=0)
        prev_tags = np.roll(tags, 1)
        prev_tags[offsets[:-1]] = -1
        np.add.at(transition_grad, (prev_tags, tags), 1)
        residuals[np.arange(len(tags)), tags] += 1
        grads_by_tag = [
            np.bincount(
                features.ravel(), np.tile(column, len(features)), len(self.weights)
            )
            for column in residuals.T
        ]
        return np.column_stack(grads_by_tag), transition_grad

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence. Sequences must be non-empty."""
        lengths = np.diff(offsets)
        tags = np.empty(features.shape[1], np.int64)
        is_long = lengths > _LONGEST_IN_BATCH
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long], strict=True):
            tags[start:end] = self._best_long_path(features[:, start:end])
        # A batch takes as many steps as its longest sequence, so batch similar lengths together.
        length_order = np.argsort(lengths)[: np.count_nonzero(~is_long)]
        is_batch_start = is_group_start(
            np.cumsum(lengths[length_order]) // _TOKENS_PER_BATCH
        )
        for batch in np.split(length_order, np.flatnonzero(is_batch_start))[1:]:
            tokens = concat_ranges(offsets[batch], lengths[batch])
            emissions = self._scores(features.take(tokens, axis=1))
            tags[tokens] = self._best_paths(
                emissions, lengths_to_offsets(lengths[batch])
            )
        return tags

    def _best_paths(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        steps = _get_timestep_indices(offsets)
        path_scores = []
        for tokens in steps:
            scores = np.ascontiguousarray(emissions.take(tokens, axis=0).T)
            if path_scores:
                scores += (
                    path_scores[-1][:, None, : len(tokens)] + self.moves[:-1, :, None]
                ).max(axis=0)
            else:
                scores += self.moves[-1][:, None]
            path_scores.append(scores)
        tags = np.empty(len(emissions), np.int64)
        next_tags = np.empty(0, np.int64)
        for tokens, scores in zip(reversed(steps), reversed(path_scores), strict=True):
            scores[:, : len(next_tags)] += self.moves[:-1].take(next_tags, axis=1)
            tags[tokens] = next_tags = scores.argmax(axis=0)
        return tags

    def _best_long_path(self, features: np.ndarray) -> np.ndarray:
        """Decode one sequence of any length in double precision, storing only backpointers."""
        length = features.shape[1]
        tag_ids = np.arange(self.moves.shape[1])
        backpointers = np.empty(
            (length, len(tag_ids)), np.min_scalar_type(len(tag_ids))
        )
        transitions_t = self.moves[:-1].T.astype(np.float64, order="C")
        incoming_scores = self.moves[-1]
        for start in range(0, length, _TOKENS_PER_BATCH):
            emissions = self._scores(features[:, start : start + _TOKENS_PER_BATCH])
            for token, scores in enumerate(emissions.astype(np.float64), start):
                path_scores = incoming_scores + scores
                candidate_scores = transitions_t + path_scores
                backpointers[token] = prev_tags = candidate_scores.argmax(axis=1)
                incoming_scores = candidate_scores[tag_ids, prev_tags]
        tags = np.full(length, path_scores.argmax())
        for token in reversed(range(length - 1)):
            tags[token] = backpointers[token, tags[token + 1]]
        return tags

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores


def _get_timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, ordered by descending sequence length."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]
