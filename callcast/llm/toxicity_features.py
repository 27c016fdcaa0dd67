"""Dense feature extraction for toxicity scoring."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from callcast.llm.arrays import RaggedArray, mix64
from callcast.llm.text import LOW_BYTE_MASKS, Words, alphanumeric, between, to_byte_rows

# Common English insults and profanity, matched independently of the training labels.
INSULTS = (
    "asshole bastard bitch creep crap damn dumb fool fuck fucking hate idiot idiots imbecile jerk loser losers "
    "moron morons shit stupid ugly"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch euer tu toi vous votre vos tú usted ustedes "
    "vosotros"
).split()
# Leetspeak characters and the letters they replace.
DISGUISES, DISGUISED = b"013457@$!", b"oieastasi"

STEM_BYTES = (5, 6, 7)
STRENGTHS = (0.3, 0.45, 0.6, 0.8)
NEARBY_WORDS = 3

_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(DISGUISES, DISGUISED), np.uint8)


def _is_letter(data: np.ndarray) -> np.ndarray:
    return between(data, "a", "z") | (data > 127)


def _deobfuscate(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Lowercase texts and normalise leetspeak, e.g. ``id1ot`` to ``idiot``.

    Return the normalised bytes and a mask of the obfuscation characters found between two letters.
    """
    lowercased = to_byte_rows(pc.ascii_lower(texts), b" ")
    data = lowercased.values.copy()
    is_letter = _is_letter(lowercased.values)
    is_obfuscated = (
        np.roll(is_letter, 1) & np.roll(is_letter, -1) & ~is_letter & (data > ord(" "))
    )
    is_obfuscated[is_obfuscated] = np.isin(data[is_obfuscated], list(DISGUISES + b"*#"))
    data[is_obfuscated] = _DEOBFUSCATION_TABLE[data[is_obfuscated]]
    return RaggedArray(data, lowercased.bounds), is_obfuscated


def _stem_hashes(words: Words) -> list[np.ndarray]:
    """Hash each word's prefix at every length in ``STEM_BYTES``. Shorter words fall back to their full-word hash."""
    word_hashes = words.hashes.values
    return [
        np.where(
            words.sizes >= size, mix64(words.heads & LOW_BYTE_MASKS[size]), word_hashes
        )
        for size in STEM_BYTES
    ]


def terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct word and stem hashes, with their counts. Stems match a word's inflected forms."""
    words = Words.of_bytes(_deobfuscate(texts)[0], alphanumeric)
    hashes = np.stack([words.hashes.values, *_stem_hashes(words)], axis=1)
    long_enough = words.sizes[:, None] >= [0, *STEM_BYTES]
    return (
        RaggedArray(hashes.ravel(), hashes.shape[1] * words.hashes.bounds)
        .where(long_enough.ravel())
        .counted()
    )


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their strengths as indicators of toxicity, from 0 to 1."""

    terms: pd.Index
    strengths: np.ndarray

    def strength(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.strengths, 0)[
            self.terms.get_indexer(hashes.view(np.int64))
        ]


def _is_one_of(words: Words, word_list: Iterable[str]) -> np.ndarray:
    return pd.Index(words.hashes.values).isin(
        Words.of(pa.array(word_list)).hashes.values
    )


def features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute document-level features for each text, keyed by feature name."""
    normalised, is_obfuscated = _deobfuscate(texts)
    words = Words.of_bytes(normalised, alphanumeric)
    data = normalised.values
    n_words = words.hashes.lengths

    word_strength = lexicon.strength(words.hashes.values)
    stem_strength = np.maximum.reduce(
        [word_strength, *map(lexicon.strength, _stem_hashes(words))]
    )
    is_insult = _is_one_of(words, INSULTS)
    is_second_person = _is_one_of(words, SECOND_PERSON)
    near_second_person = np.zeros_like(is_second_person)
    text_idx = words.hashes.owners
    for distance in range(1, NEARBY_WORDS + 1):
        same_text = text_idx[distance:] == text_idx[:-distance]
        near_second_person[distance:] |= is_second_person[:-distance] & same_text
        near_second_person[:-distance] |= is_second_person[distance:] & same_text
    word_flags = {
        **{
            f"words_over_{threshold}": word_strength >= threshold
            for threshold in STRENGTHS
        },
        **{
            f"stems_over_{threshold}": stem_strength >= threshold
            for threshold in STRENGTHS
        },
        "insults": is_insult,
        "second_person": is_second_person,
        "aimed_at_reader": near_second_person
        & (is_insult | (stem_strength >= STRENGTHS[1])),
    }
    byte_flags = {
        "capitals": between(to_byte_rows(texts, b" ").values, "A", "Z"),
        "punctuation": (data > ord(" ")) & ~alphanumeric(data),
        "exclamations": (data == ord("!")) | (data == ord("?")),
        "masked_letters": is_obfuscated,
        "stretched_letters": (data == np.roll(data, 1))
        & (data == np.roll(data, 2))
        & between(data, "a", "z"),
    }

    feature_columns = {"n_words": n_words}
    for name, flags in word_flags.items():
        feature_columns[name] = RaggedArray(flags, words.hashes.bounds).sums()
        feature_columns[f"{name}_density"] = feature_columns[name] / np.maximum(
            n_words, 1
        )
    for name, flags in byte_flags.items():
        feature_columns[f"{name}_rate"] = (
            RaggedArray(flags, normalised.bounds).sums() / normalised.lengths
        )
    return feature_columns
