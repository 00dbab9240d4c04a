"""Sentence feature extraction. A cue is a lowercased word or word prefix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from podiumflow.llm.batches import to_list_array, list_parent_indices

# A stem such as "idiot-" matches any longer word with that prefix, even if unseen in training.
STEM_LENGTHS = range(3, 9)


class CueMatches(NamedTuple):
    """Distinct (text index, cue index) pairs sorted by text, and the cue vocabulary."""

    text_nos: np.ndarray
    cue_nos: np.ndarray
    cues: pa.Array


def find_cues(texts: pa.Array, cues: pa.Array | None = None) -> CueMatches:
    """Match texts against the `cues` vocabulary, or extract all their cues if it is omitted.

    Each distinct token is processed only once.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = pc.dictionary_encode(tokens.flatten())
    token_indices, candidates = _extract_token_cues(
        encoded_tokens.dictionary.cast(pa.string())
    )
    if cues is None:
        cues = pc.unique(candidates)
    cue_indices = pc.index_in(candidates, value_set=cues)
    token_indices = token_indices[cue_indices.is_valid().to_numpy(zero_copy_only=False)]
    cues_by_token = to_list_array(
        cue_indices.drop_null().take(np.argsort(token_indices, kind="stable")),
        np.bincount(token_indices, minlength=len(encoded_tokens.dictionary)),
    )
    matches = cues_by_token.take(encoded_tokens.indices)
    text_indices = list_parent_indices(tokens)[list_parent_indices(matches)]
    pairs = np.sort(text_indices << 32 | matches.flatten().to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return CueMatches(pairs >> 32, pairs & 0xFFFFFFFF, cues)


def shorter_stems(cue: str) -> list[str]:
    """Return the shorter stems shared by every word that matches this cue."""
    return [
        f"{cue[:length]}-"
        for length in STEM_LENGTHS
        if length < len(cue.removesuffix("-"))
    ]


def _extract_token_cues(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract the cues of all tokens, returning parallel arrays of token indices and cues."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    words = parts.flatten()
    parent_indices = list_parent_indices(parts)
    lengths = pc.utf8_length(words).to_numpy()
    token_indices = [parent_indices[lengths > 0]]
    cues = [words.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        is_longer = lengths > length
        stems = pc.utf8_slice_codeunits(words.filter(is_longer), 0, length)
        token_indices.append(parent_indices[is_longer])
        cues.append(pc.binary_join_element_wise(stems, "-", ""))
    return np.concatenate(token_indices), pa.concat_arrays(cues)
