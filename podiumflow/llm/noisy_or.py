"""Multiple-instance logistic regression: learn sentence scores from document-level labels.

A sentence is toxic with probability sigmoid(bias + sum of its cue weights), and a document is clean
only if none of its sentences is toxic. The probability is rescaled to zero without cues, so length
alone never makes a document toxic; a small per-document `leak` covers labels that no cue explains.

A word that also has a benign meaning will appear by chance in any sufficiently long text. Each cue
therefore has a learned length penalty that reduces its weight as the document grows. The penalty
stays zero for cues absent from clean documents, so padding cannot mask an unambiguous insult.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BIAS = -5.0
_BIAS_HAZARD = np.logaddexp(0, BIAS)
# Fraction of a toxic document's sentences masked at each step. Without dropout, a single insult
# would explain the label and the model would learn nothing about the others in that document.
_DROPOUT = 0.2
# The length penalty starts at about this many characters and then grows logarithmically.
_SHORT_TEXT_CHARS = 1000
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3


class TrainingBags(NamedTuple):
    """Labelled documents as bags of sentences, with one hit per cue in a sentence."""

    toxic: np.ndarray
    importance: np.ndarray
    n_chars: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray


def apply_length_penalty(
    weights: np.ndarray, length_penalties: np.ndarray, n_chars: np.ndarray
) -> np.ndarray:
    """Return hit weights adjusted for document length, clipped at zero."""
    return np.maximum(weights - length_penalties * _log_length(n_chars), 0)


def _log_length(n_chars: np.ndarray) -> np.ndarray:
    return np.log1p(n_chars / _SHORT_TEXT_CHARS)


def sentence_hazards(
    weights: np.ndarray, sentence_indices: np.ndarray, n_sentences: int
) -> np.ndarray:
    """Compute each sentence's hazard, -log(1 - p), from hit weights; hazards sum under noisy-OR."""
    scores = np.bincount(sentence_indices, weights, n_sentences)
    return np.logaddexp(0, BIAS + scores) - _BIAS_HAZARD


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard, or a sum of hazards, to a probability."""
    return -np.expm1(-hazard)


def fit(
    bags: TrainingBags, initial_weights: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the cue weights, length penalties and leak hazard by maximum likelihood.

    Uses projected Adam. Each unit of weight or length penalty costs `l1_penalty` in
    log-likelihood, so a cue that only co-occurs with more predictive ones shrinks to zero.
    """
    n_documents = len(bags.toxic)
    n_sentences = len(bags.document_of_sentence)
    cues = bags.cue_of_hit
    n_chars = bags.n_chars[bags.document_of_sentence[bags.sentence_of_hit]]
    params = np.concatenate(
        [initial_weights, np.zeros_like(initial_weights), [np.log(0.01)]]
    )
    weights, length_penalties = np.split(params[:-1], 2)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    dropout_rates = _DROPOUT * bags.toxic[bags.document_of_sentence]
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        keep_mask = rng.random(n_sentences) >= dropout_rates
        hit_weights = apply_length_penalty(
            weights[cues], length_penalties[cues], n_chars
        )
        leak = np.exp(params[-1])
        masked_hazards = keep_mask * sentence_hazards(
            hit_weights, bags.sentence_of_hit, n_sentences
        )
        doc_hazards = leak + np.bincount(
            bags.document_of_sentence, masked_hazards, n_documents
        )
        doc_grads = bags.importance * (
            1 - bags.toxic / hazard_to_probability(doc_hazards)
        )
        sentence_grads = (
            keep_mask
            * doc_grads[bags.document_of_sentence]
            * hazard_to_probability(masked_hazards + _BIAS_HAZARD)
        )
        hit_grads = sentence_grads[bags.sentence_of_hit] * (
            (hit_weights > 0) | (length_penalties[cues] == 0)
        )
        cue_grads = [
            np.bincount(cues, hit_grads * factor, len(initial_weights))
            for factor in (1, -_log_length(n_chars))
        ]
        # A prior of one toxic and ten clean documents without cues keeps the leak small but positive.
        gradient = np.append(
            np.concatenate(cue_grads) + l1_penalty, leak * (doc_grads.sum() + 10) - 1
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return weights, length_penalties, float(np.exp(params[-1]))
