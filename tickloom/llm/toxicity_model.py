"""Toxicity classifier using word and subword embeddings over sliding windows, trained on document-level labels.

Each word is represented by its word embedding, if it is in the training vocabulary, concatenated with its pooled
character n-gram embeddings, which generalize to unseen spellings. A text's score is the maximum over its windows.
Labels do not identify the toxic window, so training alternates between selecting the highest-scoring window and
fitting to it (multiple-instance learning).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import gru
from tickloom.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from tickloom.llm.probminhash import compute_signatures, weighted_shingles
from tickloom.llm.words import Words, split_terms

WINDOW, STRIDE = 48, 40
WORD_SIZE, CHARACTER_SIZE, HIDDEN_SIZE = 4, 4, 8
GRAM_BYTES, GRAM_BITS = (4, 6), 18
WINDOWS_PER_BATCH = 1024
ROUNDS, STEPS_PER_ROUND, BATCH = 3, 120, 64
NETWORK_RATE, EMBEDDING_RATE = 0.01, 0.5
# Probability that a non-toxic window is labelled toxic.
LABEL_NOISE = 0.1
MIN_LOG_ODDS = 2


@dataclass(frozen=True)
class Windows:
    """Sliding windows covering all words, with each text's last window aligned to its end. ``offsets`` are per text."""

    words: Words
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, words: Words) -> "Windows":
        max_shifts = np.maximum(words.counts - WINDOW, 0)
        counts = -(-max_shifts // STRIDE) + 1
        shifts = np.minimum(
            ranges(np.zeros_like(counts), counts) * STRIDE, max_shifts.repeat(counts)
        )
        starts = words.offsets[:-1].repeat(counts) + shifts
        stops = words.offsets[1:].repeat(counts)
        # Append an empty string to the vocabulary as the padding token for texts shorter than a window.
        padded_ids = np.append(words.ids, np.int32(len(words.vocabulary)))
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
        return cls(
            Words(vocabulary, padded_ids, words.offsets),
            starts,
            stops,
            lengths_to_offsets(counts),
        )

    def __getitem__(self, chosen: np.ndarray | slice) -> np.ndarray:
        positions = self.starts[chosen, None] + np.arange(WINDOW)
        return self.words.ids[
            np.where(positions < self.stops[chosen, None], positions, -1)
        ]

    def passes(self) -> list[slice]:
        return [
            slice(start, start + WINDOWS_PER_BATCH)
            for start in range(0, len(self.starts), WINDOWS_PER_BATCH)
        ]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text."""
        return np.lexsort((scores, offsets_to_segment_ids(self.offsets)))[
            self.offsets[1:] - 1
        ]


@dataclass(frozen=True)
class SubwordFeatures:
    """Embedding table rows for a set of words and their n-grams, with each n-gram's word index and pooling weight."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_owners: np.ndarray
    gram_shares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """GRU classifier. ``known_words`` holds sorted hashes; out-of-vocabulary words use the last ``word_table`` row."""

    known_words: np.ndarray
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: gru.Weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and starting word index of each text's most toxic window."""
        windows = Windows.over(split_terms(texts))
        logits = self.logits(windows)
        top_windows = windows.worst(logits)
        return (
            gru.sigmoid(logits[top_windows].astype(float)),
            windows.starts[top_windows] - windows.words.offsets[:-1],
        )

    def logits(self, windows: Windows) -> np.ndarray:
        projected = gru.project_inputs(
            self.weights, self.vocabulary_vectors(windows.words)
        )
        return np.concatenate(
            [
                gru.ForwardPass(self.weights, projected, windows[chunk]).logits
                for chunk in windows.passes()
            ]
        )

    def vocabulary_vectors(self, words: Words) -> np.ndarray:
        rows = self.word_rows(words)
        chunks = (slice(start, start + 20_000) for start in range(0, len(rows), 20_000))
        return np.concatenate(
            [
                self.vectors(
                    extract_subword_features(words.vocabulary[chunk], rows[chunk])
                )
                for chunk in chunks
            ]
        )

    def word_rows(self, words: Words) -> np.ndarray:
        return (
            pc.index_in(words.hashes(), pa.array(self.known_words))
            .fill_null(-1)
            .to_numpy()
        )

    def vectors(self, features: SubwordFeatures) -> np.ndarray:
        gram_vectors = (
            self.gram_table.take(features.gram_rows, axis=0) * features.gram_shares
        )
        subword_vectors = gru.scatter_add_rows(
            gram_vectors, features.gram_owners, len(features.word_rows)
        )
        return np.hstack([self.word_table[features.word_rows], subword_vectors])


def extract_subword_features(
    vocabulary: pa.Array, word_rows: np.ndarray
) -> SubwordFeatures:
    """Hash the byte n-grams of each word after adding ``<`` and ``>`` boundary markers."""
    data, offsets = flat_bytes(pc.binary_join_element_wise("<", vocabulary, ">", ""))
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    gram_rows, word_indices = [], []
    for width in GRAM_BYTES:
        counts = np.maximum(np.diff(offsets) - width + 1, 0)
        grams = byte_windows[ranges(offsets[:-1], counts)] & (256**width - 1)
        gram_rows.append(
            (grams * 0x9E3779B97F4A7C15 >> 64 - GRAM_BITS).astype(np.int64)
        )
        word_indices.append(np.arange(len(counts)).repeat(counts))
    gram_rows = np.concatenate(gram_rows)
    word_indices = np.concatenate(word_indices)
    pooling_weights = 1 / np.sqrt(
        np.bincount(word_indices)[word_indices], dtype=np.float32
    )
    return SubwordFeatures(word_rows, gram_rows, word_indices, pooling_weights[:, None])


def fit(texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on labelled texts. If either class is missing, the model always predicts the smoothed toxic base rate."""
    keep_mask = _deduplication_mask(texts, is_toxic)
    is_toxic = is_toxic[keep_mask]
    windows = Windows.over(split_terms(texts.filter(keep_mask)))
    rng = np.random.default_rng(seed)
    model = _init_model(windows.words, is_toxic, rng)
    if is_toxic.all() or not is_toxic.any():
        model.weights["output"][:] = 0
        model.weights["intercept"][:] = np.log(
            (is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 0.9)
        )
        return model
    word_rows = model.word_rows(windows.words)
    optimiser = gru.Adam(model.weights)
    negatives = np.flatnonzero(~is_toxic[offsets_to_segment_ids(windows.offsets)])
    word_scores = model.vocabulary_vectors(windows.words).sum(axis=1)
    initial_scores = np.concatenate(
        [word_scores[windows[chunk]].sum(axis=1) for chunk in windows.passes()]
    )
    labels = np.repeat(np.float32([1, 0, 0]), [BATCH // 4, BATCH // 2, BATCH // 4])
    for round_index in range(ROUNDS):
        top_windows = windows.worst(
            model.logits(windows) if round_index else initial_scores
        )
        pools = [
            (top_windows[is_toxic], BATCH // 4),
            (top_windows[~is_toxic], BATCH // 2),
            (negatives, BATCH // 4),
        ]
        for _ in range(STEPS_PER_ROUND):
            batch = windows[
                np.concatenate([rng.choice(pool, count) for pool, count in pools])
            ]
            unique_ids, batch = np.unique(
                _mask_toxic_words(batch, word_scores, rng), return_inverse=True
            )
            features = extract_subword_features(
                windows.words.vocabulary.take(unique_ids), word_rows[unique_ids]
            )
            _train_step(
                model, optimiser, features, batch, labels, 1 - round_index / ROUNDS
            )
    return model


def _deduplication_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that drops near-duplicates within each class, which would make their rare words look toxic."""
    keep_mask = np.ones(len(texts), bool)
    seen = set()
    for start in range(0, len(texts), 256):
        bands = compute_signatures(
            weighted_shingles(texts[start : start + 256], 3), 8
        ).view(np.uint32)
        for index, text_bands in enumerate(bands.tolist(), start):
            bucket_keys = {(is_toxic[index], *band) for band in enumerate(text_bands)}
            keep_mask[index] = seen.isdisjoint(bucket_keys)
            seen |= bucket_keys
    return keep_mask


def _init_model(
    words: Words, is_toxic: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Initialize a model with an embedding for each word that occurs in at least two texts.

    The first component of every word and n-gram embedding is initialized from its toxicity log odds.
    """
    vocab_size = len(words.vocabulary)
    text_ids, word_ids = np.divmod(
        np.unique(offsets_to_segment_ids(words.offsets) * vocab_size + words.ids[:-1]),
        vocab_size,
    )
    counts = np.stack(
        [
            np.bincount(word_ids[is_toxic[text_ids] == label], minlength=vocab_size)
            for label in (True, False)
        ]
    )
    hashes = words.hashes()
    known_ids = np.flatnonzero(counts.sum(axis=0) >= 2)
    known_ids = known_ids[np.argsort(hashes[known_ids])]
    word_table = np.zeros((len(known_ids) + 1, WORD_SIZE), np.float32)
    word_table[:-1, 0] = _toxic_log_odds(counts[:, known_ids])
    features = extract_subword_features(words.vocabulary, np.arange(vocab_size))
    gram_table = np.zeros((1 << GRAM_BITS, CHARACTER_SIZE), np.float32)
    gram_table[:, 0] = (
        _toxic_log_odds(
            gru.scatter_add_rows(
                counts.T[features.gram_owners], features.gram_rows, len(gram_table)
            ).T
        )
        / 2
    )
    weights = gru.init_weights(WORD_SIZE + CHARACTER_SIZE, HIDDEN_SIZE, rng)
    return ToxicityModel(hashes[known_ids], word_table, gram_table, weights)


def _toxic_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the log odds of features that are significantly more frequent in toxic texts, and 0 for the rest.

    ``counts`` has one row for toxic texts and one for non-toxic texts. The result guides window selection in
    the first training round.
    """
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_lifts = np.log((counts + priors) / (counts.sum(axis=0) + 1) / priors)
    is_significant = (counts * log_lifts).sum(axis=0) > np.log(
        np.count_nonzero(counts.any(axis=0)) + 1
    )
    log_odds = log_lifts[0] - log_lifts[1]
    return np.where(
        is_significant & (log_odds > MIN_LOG_ODDS), np.minimum(log_odds, 4), 0
    )


def _mask_toxic_words(
    batch: np.ndarray, word_scores: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """In about 70% of windows, replace all toxic words except the top one with the window's lowest-scoring word.

    A text's top window has more toxic words than most, so without this augmentation the model would miss
    isolated insults.
    """
    noisy_scores = word_scores[batch] * rng.uniform(0.8, 1, batch.shape)
    rows = np.arange(len(batch))
    mask = (noisy_scores > 0) & (rng.random((len(batch), 1)) < 0.7)
    mask[rows, noisy_scores.argmax(axis=1)] = False
    return np.where(mask, batch[rows, noisy_scores.argmin(axis=1)][:, None], batch)


def _train_step(
    model: ToxicityModel,
    optimiser: gru.Adam,
    features: SubwordFeatures,
    batch: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one gradient step on the log loss. Embeddings use plain SGD, so rare words get only small updates."""
    vectors = model.vectors(features)
    forward = gru.ForwardPass(
        model.weights, gru.project_inputs(model.weights, vectors), batch, learning=True
    )
    scores = gru.sigmoid(forward.logits)
    soft_labels = labels * scores / (scores + LABEL_NOISE * (1 - scores))
    gradients, d_vectors = forward.gradients(
        vectors, (scores - soft_labels) / len(labels)
    )
    optimiser.step(gradients, lr_scale * NETWORK_RATE)
    word_updates, subword_updates = np.hsplit(
        lr_scale * EMBEDDING_RATE * d_vectors, [WORD_SIZE]
    )
    np.subtract.at(model.word_table, features.word_rows, word_updates)
    np.subtract.at(
        model.gram_table,
        features.gram_rows,
        subword_updates[features.gram_owners] * features.gram_shares,
    )
