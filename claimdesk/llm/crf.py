"""Linear-chain conditional random field (CRF) for BIO sequence tagging."""

from dataclasses import dataclass

import numpy as np

from claimdesk.llm.arrays import expand_ranges, sizes_to_offsets, mark_run_starts

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_EPOCHS, _CHAINS_PER_STEP, _RATE = 5, 128, 0.3


@dataclass(frozen=True)
class ChainModel:
    """Linear-chain CRF with an implicit ``OUTSIDE`` token before and after each sequence.

    ``weights[f, v, t]`` is the score of tag ``t`` when feature ``f`` has value ``v``. ``transitions[s, t]`` is the
    score of a transition from tag ``s`` to tag ``t``.

    ``features`` has shape ``(n_features, n_tokens)`` and holds the concatenated sequences. ``lengths`` gives the
    number of tokens in each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        n_values: int,
        seed: int,
    ) -> "ChainModel":
        """Maximise the conditional likelihood of the tags with AdaGrad."""
        model = cls(
            np.zeros((len(features), n_values, len(TAGS)), np.float32),
            np.zeros((len(TAGS), len(TAGS))),
        )
        weights = model.weights.reshape(-1, len(TAGS))
        weight_accum = np.ones_like(weights)
        transition_accum = np.ones_like(model.transitions)
        rng = np.random.default_rng(seed)
        offsets = sizes_to_offsets(lengths)
        training_order = np.concatenate(
            [rng.permutation(np.flatnonzero(lengths)) for _ in range(_EPOCHS)]
        )
        for batch_start in range(0, len(training_order), _CHAINS_PER_STEP):
            batch = training_order[batch_start : batch_start + _CHAINS_PER_STEP]
            _, token_idx = expand_ranges(offsets[batch], lengths[batch])
            emission_grad, transition_grad = model.gradients(
                features[:, token_idx], lengths[batch], tags[token_idx]
            )
            weight_idx = (
                features[:, token_idx] + n_values * np.arange(len(features))[:, None]
            )
            active_idx, inverse_idx = np.unique(weight_idx.ravel(), return_inverse=True)
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse_idx, np.tile(grad, len(features)))
                    for grad in emission_grad.T
                ]
            )
            weight_accum[active_idx] += weight_grad**2
            weights[active_idx] -= (
                _RATE * weight_grad / np.sqrt(weight_accum[active_idx])
            )
            transition_accum += transition_grad**2
            model.transitions[:] -= _RATE * transition_grad / np.sqrt(transition_accum)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(
            feature_weights.take(values, axis=0)
            for feature_weights, values in zip(self.weights, features)
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute emission and transition gradients (expected minus observed counts) using forward-backward."""
        scores = self.emissions(features).astype(float)
        exp_transitions = np.exp(self.transitions)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        first_idx, last_idx, timesteps = _get_timestep_indices(lengths)
        observed = np.eye(len(TAGS))[tags]
        forward = np.empty_like(scores)
        backward = np.empty_like(scores)
        prev_observed = np.roll(observed, 1, axis=0)
        forward[first_idx] = prev_observed[first_idx] = np.eye(len(TAGS))[OUTSIDE]
        backward[last_idx] = exp_transitions[:, OUTSIDE]
        for idx in timesteps:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ exp_transitions * potentials[idx - 1]
            )
        for idx in reversed(timesteps):
            backward[idx - 1] = _normalize_rows(
                (potentials[idx] * backward[idx]) @ exp_transitions.T
            )
        weighted_backward = potentials * backward
        weighted_backward /= (forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        emission_grad = forward @ exp_transitions * weighted_backward - observed
        transition_grad = (
            exp_transitions * (forward.T @ weighted_backward)
            - prev_observed.T @ observed
        )
        transition_grad[:, OUTSIDE] += emission_grad[last_idx].sum(axis=0)
        return emission_grad, transition_grad

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag path for each sequence.

        If ``OUTSIDE`` has an emission margin above the maximum gain from a token's two transitions, every optimal
        path tags that token ``OUTSIDE``. Viterbi therefore only runs on the short segments between such tokens.
        """
        scores = self.emissions(features)
        outside_margin = scores[:, OUTSIDE] - np.maximum(
            scores[:, BEGIN], scores[:, INSIDE]
        )
        max_gain = sum(
            (matrix - matrix[OUTSIDE]).max()
            for matrix in (self.transitions, self.transitions.T)
        )
        ambiguous_idx = np.flatnonzero(outside_margin <= max_gain)
        sequence_ids = np.searchsorted(
            sizes_to_offsets(lengths), ambiguous_idx, "right"
        )
        segment_starts = np.flatnonzero(
            mark_run_starts(sequence_ids, ambiguous_idx - np.arange(len(ambiguous_idx)))
        )
        tags = np.full(len(scores), OUTSIDE)
        tags[ambiguous_idx] = self._viterbi(
            scores[ambiguous_idx], np.diff(segment_starts, append=len(ambiguous_idx))
        )
        return tags

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        first_idx, last_idx, timesteps = _get_timestep_indices(lengths)
        best_scores = scores.astype(float)
        backpointers = np.zeros(scores.shape, int)
        best_scores[first_idx] += self.transitions[OUTSIDE]
        for idx in timesteps:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        tags = np.empty(len(scores), int)
        tags[last_idx] = (best_scores[last_idx] + self.transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        for idx in reversed(timesteps):
            tags[idx - 1] = backpointers[idx, tags[idx]]
        return tags


def _get_timestep_indices(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return indices for vectorizing across sequences: first tokens, last tokens and each timestep after the first."""
    order = np.argsort(-lengths, kind="stable")
    starts = sizes_to_offsets(lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    return (
        starts,
        starts + lengths - 1,
        [starts[:count] + step for step, count in enumerate(active_counts, 1)],
    )


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)
