"""A linear-chain conditional random field (CRF) that tags PII using token shape features.

Each token is scored on its own and its neighbours' features from ``word_shapes``. Labels follow the
BIOES scheme: either 'outside', or an entity kind combined with the token's *role* in the span
(begin, inside, end or single). Based on Lafferty, McCallum and Pereira, 2001.

Decoding is constrained to span structures seen in training. A token can only take labels observed
with its outline, and adjacent tokens can only share a span if their outlines did so in training,
across the same gap. Between any other pair, the CRF transitions through 'outside'. This splits a
text of any length into independent *chains*, usually a few tokens long, that are decoded in
batches. A linear-chain model cannot enforce counts, so a decoded span is kept only if its
punctuation matches that of a training span of the same kind.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyloom.llm.buffers import slice_by_size
from tallyloom.llm.word_shapes import (
    FEATURES,
    GAPS,
    OUTLINES,
    CONTEXT_TOKENS,
    Tokens,
    tokenize,
)

CONTEXT_OFFSETS = range(-CONTEXT_TOKENS, CONTEXT_TOKENS + 1)

# Label encoding: 0 is 'outside', followed by the four roles of each entity kind.
OUTSIDE, ROLES = 0, 4
BEGIN, INSIDE, END, SINGLE = range(ROLES)
FORBIDDEN_SCORE = -1e9

TRAINING_STEPS = 40
LEARNING_RATE = 0.25
REGULARIZATION_STRENGTH = 0.1

# Training margin against false positives on non-PII tokens, so ambiguous text stays untagged.
PRECISION_BIAS = 2.0

# Down-weight features by distance so that context cannot outweigh the token itself.
PROXIMITY_WEIGHTS = np.array([2 / (1 + abs(offset)) for offset in CONTEXT_OFFSETS])[
    :, None, None
]

TOKENS_PER_BATCH = 1 << 13
PUNCTUATION_PATTERN = re.compile(r"[^\w\s]|_")


class Span(NamedTuple):
    """An entity span, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int

    def skeleton(self, text: str) -> tuple[str, str]:
        """Return the span's entity kind and its punctuation sequence in ``text``."""
        return self.kind, "".join(
            PUNCTUATION_PATTERN.findall(text, self.start, self.end)
        )


@dataclass(frozen=True)
class CrfTagger:
    """A trained CRF. ``emissions[offset, symbol]`` holds the label scores from one context token.

    ``takes[outline, label]``, ``joins[outline, gap, next outline]`` and ``skeletons`` record the
    labels, adjacent token pairs and punctuation sequences observed in the training spans.
    """

    kinds: Sequence[str]
    emissions: np.ndarray
    transitions: np.ndarray
    takes: np.ndarray
    joins: np.ndarray
    skeletons: frozenset[tuple[str, str]]

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans from the most probable label sequence for each full text."""
        tokens = tokenize(texts)
        positions, is_chain_start = _find_candidate_chains(
            tokens.symbols, self.takes, self.joins
        )
        bounds = np.append(np.flatnonzero(is_chain_start), len(positions))
        labels = np.zeros(len(positions), int)
        for chains in slice_by_size(np.diff(bounds), TOKENS_PER_BATCH):
            batch = slice(bounds[chains.start], bounds[chains.stop])
            scores = _compute_emission_scores(
                self.emissions, tokens.symbols, positions[batch]
            )
            labels[batch] = viterbi(
                scores, bounds[chains] - batch.start, self.transitions
            )

        positions, (kind_ids, roles) = positions[labels > 0], np.divmod(
            labels[labels > 0] - 1, ROLES
        )
        is_first = np.isin(roles, [BEGIN, SINGLE])
        is_last = np.isin(roles, [END, SINGLE])
        starts = tokens.start[positions[is_first]]
        ends = tokens.end[positions[is_last]]
        rows = np.searchsorted(tokens.text_starts, starts, "right") - 1
        text_offsets = tokens.text_starts[rows]
        spans = [[] for _ in texts]
        candidates = np.column_stack(
            [rows, kind_ids[is_first], starts - text_offsets, ends - text_offsets]
        )
        for row, kind_id, start, end in candidates.tolist():
            span = Span(self.kinds[kind_id], start, end)
            if span.skeleton(texts[row]) in self.skeletons:
                spans[row].append(span)
        return spans


def train_crf(texts: Sequence[str], spans: Sequence[Iterable[Span]]) -> CrfTagger:
    """Train a CRF on labelled texts. If spans share a token, the first takes precedence."""
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    tokens = tokenize(texts)
    num_labels = 1 + ROLES * len(kinds)
    labels = _spans_to_labels(tokens, spans, kinds)
    outlines = OUTLINES[tokens.symbols]

    allowed_labels = np.zeros((OUTLINES.max() + 1, num_labels), bool)
    allowed_labels[outlines, labels] = allowed_labels[:, OUTSIDE] = True
    allowed_pairs = np.zeros((len(allowed_labels), GAPS, len(allowed_labels)), bool)
    continuations = np.flatnonzero(_has_role(labels, INSIDE, END))
    allowed_pairs[
        outlines[continuations - 1],
        tokens.symbols[continuations] % GAPS,
        outlines[continuations],
    ] = True

    emission_mask = FORBIDDEN_SCORE * ~allowed_labels[OUTLINES]
    transition_mask = FORBIDDEN_SCORE * ~_allowed_transitions(num_labels)
    chains = _find_candidate_chains(tokens.symbols, allowed_labels, allowed_pairs)
    weights, transitions = _fit_weights(
        tokens.symbols, labels, *chains, emission_mask, transition_mask
    )
    emissions = sum(weights[:, feature] for feature in FEATURES.T)
    emissions[CONTEXT_TOKENS] += emission_mask
    skeletons = frozenset(
        span.skeleton(text)
        for text, text_spans in zip(texts, spans)
        for span in text_spans
    )
    return CrfTagger(
        kinds,
        emissions,
        transitions + transition_mask,
        allowed_labels,
        allowed_pairs,
        skeletons,
    )


def viterbi(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best labels for the chains beginning at ``starts``, each bounded by 'outside'."""
    first_tokens, last_tokens, active_counts = _sort_chains_by_length(
        starts, len(scores)
    )
    best_scores = scores[first_tokens] + transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.min_scalar_type(len(transitions)))
    for step, num_active in enumerate(active_counts, 1):
        idx = first_tokens[:num_active] + step
        path_scores = best_scores[:num_active, None] + transitions.T
        backpointers[idx], best_scores[:num_active] = (
            path_scores.argmax(axis=2),
            path_scores.max(axis=2) + scores[idx],
        )
    labels = np.zeros(len(scores), np.int64)
    labels[last_tokens] = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step in range(len(active_counts), 0, -1):
        idx = first_tokens[: active_counts[step - 1]] + step
        labels[idx - 1] = backpointers[idx, labels[idx]]
    return labels


def _spans_to_labels(
    tokens: Tokens, spans: Sequence[Iterable[Span]], kinds: list[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.symbols), np.int64)
    bounds = np.searchsorted(tokens.start, tokens.text_starts)
    for row, text_spans in enumerate(spans):
        unpadded = slice(bounds[row], bounds[row + 1] - CONTEXT_TOKENS)
        starts, ends = (
            offsets[unpadded] - tokens.text_starts[row]
            for offsets in (tokens.start, tokens.end)
        )
        for kind, start, end in text_spans:
            covered = unpadded.start + np.flatnonzero((ends > start) & (starts < end))
            if len(covered) and not labels[covered].any():
                roles = (
                    [BEGIN, *[INSIDE] * (len(covered) - 2), END]
                    if len(covered) > 1
                    else SINGLE
                )
                labels[covered] = 1 + ROLES * kinds.index(kind) + np.array(roles)
    return labels


def _has_role(labels: np.ndarray, *roles: int) -> np.ndarray:
    return (labels != OUTSIDE) & np.isin((labels - 1) % ROLES, roles)


def _allowed_transitions(num_labels: int) -> np.ndarray:
    """Return the valid BIOES transitions: an open span must keep the same kind until it ends."""
    labels = np.arange(num_labels)
    is_open = _has_role(labels, BEGIN, INSIDE)
    is_continuation = _has_role(labels, INSIDE, END)
    kind_ids = (labels - 1) // ROLES
    return np.where(
        is_open[:, None],
        is_continuation & (kind_ids[:, None] == kind_ids),
        ~is_continuation,
    )


def _mark_joinable_tokens(symbols: np.ndarray, allowed_pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that can share a span with the previous token."""
    outlines = OUTLINES.astype(np.uint8)[symbols]
    return np.append(
        False, allowed_pairs[outlines[:-1], symbols[1:] % GAPS, outlines[1:]]
    )


def _find_candidate_chains(
    symbols: np.ndarray, allowed_labels: np.ndarray, allowed_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token positions and a chain-start mask for the chains in which a span can end."""
    labels = np.arange(allowed_labels.shape[1])
    joinable = _mark_joinable_tokens(symbols, allowed_pairs)
    can_be_single, can_end = (
        allowed_labels[:, _has_role(labels, role)].any(axis=1)[OUTLINES]
        for role in (SINGLE, END)
    )
    chain_ids = np.cumsum(~joinable, dtype=np.int32)
    is_candidate = np.zeros(len(symbols) + 1, bool)
    is_candidate[chain_ids[can_be_single[symbols] | joinable & can_end[symbols]]] = True
    positions = np.flatnonzero(is_candidate[chain_ids])
    return positions, ~joinable[positions]


def _compute_emission_scores(
    emissions: np.ndarray, symbols: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    scores = np.zeros((len(positions), emissions.shape[-1]), emissions.dtype)
    for offset, table in zip(CONTEXT_OFFSETS, emissions):
        scores += table.take(symbols[positions + offset], axis=0)
    return scores


def _fit_weights(
    symbols: np.ndarray,
    labels: np.ndarray,
    positions: np.ndarray,
    is_chain_start: np.ndarray,
    emission_mask: np.ndarray,
    transition_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximizing the regularized likelihood with Adam."""
    labels = labels[positions]
    num_labels = len(transition_mask)
    observed_transitions = np.zeros((num_labels, num_labels))
    np.add.at(
        observed_transitions,
        (np.where(is_chain_start, OUTSIDE, np.roll(labels, 1)), labels),
        1,
    )
    np.add.at(observed_transitions, (labels[np.roll(is_chain_start, -1)], OUTSIDE), 1)
    fixed_scores = emission_mask[symbols[positions]]
    fixed_scores[labels == OUTSIDE, OUTSIDE] -= PRECISION_BIAS

    # Train only on observed symbols, sharing weights between symbols that have a common feature.
    unique_symbols, symbols = np.unique(symbols, return_inverse=True)
    unique_features, feature_indices = np.unique(
        FEATURES[unique_symbols], return_inverse=True
    )
    feature_matrix = np.zeros((len(unique_symbols), len(unique_features)))
    np.put_along_axis(feature_matrix, feature_indices, 1, axis=1)
    neighbours = [symbols[positions + offset] for offset in CONTEXT_OFFSETS]

    weights = np.zeros((len(CONTEXT_OFFSETS), len(unique_features), num_labels))
    transitions = np.zeros((num_labels, num_labels))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, transitions)]
    for step in range(1, TRAINING_STEPS + 1 if len(positions) else 0):
        scores = (
            _compute_emission_scores(
                feature_matrix @ (PROXIMITY_WEIGHTS * weights), symbols, positions
            )
            + fixed_scores
        )
        residuals, expected_transitions = _compute_marginals(
            scores, is_chain_start, transitions + transition_mask
        )
        residuals[np.arange(len(labels)), labels] -= 1
        token, label = np.nonzero(residuals)
        flat_indices, nonzero_residuals = (
            neighbour[token] * num_labels + label for neighbour in neighbours
        ), residuals[token, label]
        symbol_grads = np.array(
            [
                np.bincount(idx, nonzero_residuals, len(unique_symbols) * num_labels)
                for idx in flat_indices
            ]
        )
        feature_grads = feature_matrix.T @ symbol_grads.reshape(
            len(CONTEXT_OFFSETS), len(unique_symbols), num_labels
        )
        gradients = (
            PROXIMITY_WEIGHTS * feature_grads,
            expected_transitions - observed_transitions,
        )
        for params, gradient, (mean, mean_square) in zip(
            (weights, transitions), gradients, moments
        ):
            gradient = gradient + REGULARIZATION_STRENGTH * params
            mean += 0.2 * (gradient - mean)
            mean_square += 0.2 * (gradient**2 - mean_square)
            params -= (
                LEARNING_RATE
                * (1 - step / (TRAINING_STEPS + 1))
                * mean
                / (np.sqrt(mean_square) + 0.01)
            )

    all_weights = np.zeros(
        (len(CONTEXT_OFFSETS), FEATURES.max() + 1, num_labels), np.float32
    )
    all_weights[:, unique_features] = PROXIMITY_WEIGHTS * weights
    return all_weights, transitions


def _compute_marginals(
    scores: np.ndarray, is_chain_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with forward-backward."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    first_tokens, last_tokens, active_counts = _sort_chains_by_length(
        np.flatnonzero(is_chain_start), len(scores)
    )
    step_indices = [
        first_tokens[:num_active] + step
        for step, num_active in enumerate(active_counts, 1)
    ]
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_scores * exp_transitions[OUTSIDE]
    backward = np.tile(exp_transitions[:, OUTSIDE], (len(exp_scores), 1))
    for idx in step_indices:
        forward[idx] = normalize(forward[idx - 1] @ exp_transitions * exp_scores[idx])
    for idx in reversed(step_indices):
        backward[idx - 1] = normalize(
            exp_scores[idx] * backward[idx] @ exp_transitions.T
        )

    probabilities = normalize(forward * backward)
    continuations = np.flatnonzero(~is_chain_start)
    prev_forward = forward[continuations - 1]
    normalizer = np.maximum(prev_forward @ exp_transitions, np.finfo(float).tiny)
    expected_transitions = exp_transitions * (
        prev_forward.T @ (probabilities[continuations] / normalizer)
    )
    expected_transitions[OUTSIDE] += probabilities[first_tokens].sum(axis=0)
    expected_transitions[:, OUTSIDE] += probabilities[last_tokens].sum(axis=0)
    return probabilities, expected_transitions


def _sort_chains_by_length(
    starts: np.ndarray, num_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return first and last token indices, longest chain first, and the active chain counts.

    The counts give the number of chains that have a second token, a third token, and so on.
    """
    lengths = np.diff(starts, append=num_tokens)
    order = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    )
    return starts[order], (starts + lengths - 1)[order], active_counts
