"""Dense feature extraction for toxicity classification."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.kernels.words import WordBatch, iter_word_batches

NUM_FOLDS = 10
STEM_LENGTH = 4
PROXIMITY_WINDOW = 5
_MAX_VOTES = 5
# A term with this much evidence is very unlikely to be in a lexicon by chance.
STRONG_EVIDENCE = 12.0

# Seed list of common insults in English, French, German and Spanish, which applies even before any training.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons
    pathetic scum stupid trash ugly worthless
    abruti connard crétin débile imbécile ordure salaud
    abschaum arschloch depp dummkopf trottel versager
    asqueroso cabrón estúpido gilipollas idiota imbécil
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    tu toi ton vous votre
    du dich dir dein deine euch
    tú usted ustedes vosotros
""".split()

# Characters substituted for letters to evade word filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^(\pL[._-]){3,}\pL$"
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"

_LEXICON_FEATURES = (
    "hit_density",
    "strong_density",
    "evidence_density",
    "top_evidence",
    "second_evidence",
)
FEATURES = (
    "log_words",
    *(f"{kind}_{name}" for kind in ("word", "stem") for name in _LEXICON_FEATURES),
    "insult_density",
    "second_person_density",
    "aimed_insult_density",
    "capital_word_share",
    "outburst_share",
    "disguised_word_share",
    "disguised_insult_density",
)


@dataclass(frozen=True)
class Lexicon:
    """Terms and their out-of-fold toxicity ``evidence``, indexed by term and fold."""

    terms: pa.Array
    evidence: np.ndarray

    def hits(
        self, words: WordBatch, terms: pa.Array, folds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and evidence of the ``words`` whose term is in the lexicon for their text's fold."""
        term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        positions = words.places(term_indices >= 0)
        evidence = self.evidence[
            term_indices[words.codes[positions]], folds[words.owners[positions]]
        ]
        return positions[evidence > 0], evidence[evidence > 0]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``term, fold, label, count``. Per text, a word counts once and a stem once per distinct word, up to a cap."""
    for batch in batches:
        for rows, words in iter_word_batches(batch["text"]):
            fold_label_keys = (
                batch["fold"][rows].to_numpy() * 2 + batch["label"][rows].to_numpy()
            )
            normalised = _deobfuscate(words)[0].dictionary_encode()
            codes = normalised.indices.to_numpy().astype(np.int64)[words.codes]
            word_ids, text_indices = np.divmod(
                pc.unique(codes * words.n_texts + words.owners).to_numpy(),
                words.n_texts,
            )
            stems = _extract_stems(normalised.dictionary).dictionary_encode()
            for terms, term_ids in (
                (normalised.dictionary, word_ids),
                (stems.dictionary, stems.indices.to_numpy()[word_ids]),
            ):
                term_text_keys, counts = np.unique(
                    term_ids.astype(np.int64) * words.n_texts + text_indices,
                    return_counts=True,
                )
                group_keys = (
                    term_text_keys // words.n_texts * 2 * NUM_FOLDS
                    + fold_label_keys[term_text_keys % words.n_texts]
                )
                group_keys, counts = np.unique(
                    np.repeat(group_keys, counts.clip(max=_MAX_VOTES)),
                    return_counts=True,
                )
                term_ids, fold, label = np.unravel_index(
                    group_keys, (len(terms) + 1, NUM_FOLDS, 2)
                )
                yield pa.record_batch(
                    {
                        "term": terms.take(term_ids),
                        "fold": fold,
                        "label": label,
                        "count": counts,
                    }
                )


def extract_dense_features(
    words: WordBatch, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, all 0 if it has no words. Strong-evidence terms also count as insults."""
    word_counts = words.lengths()

    def density(positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return words.per_text(positions, weights) / np.maximum(word_counts, 1)

    normalised, is_obfuscated = _deobfuscate(words)
    insult_positions = words.places(pc.is_in(normalised, pa.array(INSULTS)))
    columns = [np.log1p(word_counts)]
    for terms in (normalised, _extract_stems(normalised)):
        hits, evidence = lexicon.hits(words, terms, folds)
        strong_hits = hits[evidence >= STRONG_EVIDENCE]
        columns += [
            density(hits),
            density(strong_hits),
            density(hits, evidence),
            *_top_two_evidence(words, hits, evidence),
        ]
        insult_positions = np.union1d(insult_positions, strong_hits)

    pronoun_positions = words.places(pc.is_in(normalised, pa.array(SECOND_PERSON)))
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.spellings), pc.greater(pc.utf8_length(normalised), 1)
    )
    is_exclamatory = pc.or_(
        pc.match_substring(words.spellings, "!"), pc.ends_with(words.spellings, "??")
    )
    columns += [
        density(insult_positions),
        density(pronoun_positions),
        density(_filter_by_proximity(words, insult_positions, pronoun_positions)),
        *(
            density(words.places(mask))
            for mask in (is_all_caps, is_exclamatory, is_obfuscated)
        ),
        density(
            insult_positions[np.asarray(is_obfuscated)[words.codes[insult_positions]]]
        ),
    ]
    return np.column_stack(columns)


def _deobfuscate(words: WordBatch) -> tuple[pa.Array, pa.Array]:
    """Return each distinct word lowercased, trimmed of punctuation and deobfuscated, and whether it was obfuscated."""
    normalised = pc.utf8_trim(pc.utf8_lower(words.spellings), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN)
    deobfuscated = pc.replace_substring_regex(
        normalised.filter(is_obfuscated), "[._-]", ""
    )
    for leet_char, letter in LEET_SUBSTITUTIONS.items():
        deobfuscated = pc.replace_substring(deobfuscated, leet_char, letter)
    return pc.replace_with_mask(normalised, is_obfuscated, deobfuscated), is_obfuscated


def _extract_stems(words: pa.Array) -> pa.Array:
    """Return each word's prefix, with a leading space so that stems cannot collide with whole words."""
    return pc.binary_replace_slice(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), 0, 0, " "
    )


def _top_two_evidence(
    words: WordBatch, positions: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return the two highest evidence values for each text."""
    order = np.lexsort((-evidence, words.owners[positions]))
    text_indices = words.owners[positions[order]]
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    top_two = np.zeros((2, words.n_texts))
    top_two[ranks[ranks < 2], text_indices[ranks < 2]] = evidence[order][ranks < 2]
    return top_two


def _filter_by_proximity(
    words: WordBatch, positions: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Keep the ``positions`` within ``PROXIMITY_WINDOW`` words of one of the sorted ``anchors`` in the same text."""
    keys, anchor_keys = (
        indices + words.owners[indices].astype(np.int64) * PROXIMITY_WINDOW
        for indices in (positions, anchors)
    )
    return positions[
        np.searchsorted(anchor_keys, keys - PROXIMITY_WINDOW)
        < np.searchsorted(anchor_keys, keys + PROXIMITY_WINDOW, "right")
    ]
