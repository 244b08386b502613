"""A text classifier that scores overlapping windows of words and takes the maximum as the text's score.

Each word has two embeddings: a vocabulary embedding, and the sum of its hashed character n-gram embeddings, which
handles inflected, misspelt and out-of-vocabulary words. Labels are known only for whole texts, so training moves each
text's highest-scoring window towards the label (multiple-instance learning).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.llm.arrays import (
    Chunks,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    spans,
    split_words,
    utf8_bytes,
)
from tapewatch.llm.attention_gru import (
    Adam,
    Weights,
    gradients,
    init_weights,
    compute_logits,
    sigmoid,
)

WINDOW, STRIDE = 32, 24
WIDTH, UNITS = 8, 8
GRAM_SIZES = (3, 4, 5)
GRAM_BITS = 18
USUAL_GRAMS = 36
MAX_WORDS, MIN_WORD_TEXTS = 2**16, 3

BLOCK_BYTES = 4 * 2**20
WINDOWS_PER_BATCH = 1024

TEXTS_PER_CLASS = 12
NETWORK_RATE = 0.01
EMBEDDING_RATE = 0.02
WORD_DROPOUT = 0.3

# Likelihood-ratio statistic above which a feature counts as evidence for label 1 (a p-value of about 1e-4).
SIGNIFICANCE_THRESHOLD = 15.0

# Margin subtracted from the log-odds: language or topic alone can make a feature a few times likelier under one label.
IDLE_LOG_ODDS = 1.5

# Maps non-alphanumeric ASCII bytes to spaces, so that they act as word separators.
BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass
class WindowModel:
    """Window classifier with (feature, entry) embedding tables. Unknown words share the last word entry, all zeros."""

    vocabulary: pa.Array
    word_table: np.ndarray
    gram_table: np.ndarray
    network: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum probability of label 1 over its windows, or 0 for a text without words."""
        blocks = spans(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
        return np.concatenate(
            [
                np.empty(0),
                *(self._block_scores(texts[start:stop]) for start, stop in blocks),
            ]
        )

    def entries(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )

    def embed(
        self, vocab_ids: np.ndarray, ngrams: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one embedding row per word, plus a final zero row for padding short windows."""
        embeddings = np.zeros((len(vocab_ids) + 1, 2 * WIDTH), np.float32)
        embeddings[:-1, :WIDTH] = self.word_table[:, vocab_ids].T
        for feature, table in enumerate(self.gram_table):
            embeddings[:-1, WIDTH + feature] = np.add.reduceat(
                table.take(ngrams), offsets[:-1]
            )
        embeddings[:-1, WIDTH:] /= _ngram_norms(np.diff(offsets))
        return embeddings

    def _block_scores(self, texts: pa.Array) -> np.ndarray:
        words = _tokenise_texts(texts)
        inputs = self.embed(self.entries(words.distinct), *_hash_ngrams(words.distinct))
        counts = _window_counts(words)
        text_ids = offsets_to_row_indices(lengths_to_offsets(counts))
        window_ids = concat_ranges(np.zeros_like(counts), counts)
        max_logits = np.full(len(texts), -np.inf)
        for start in range(0, len(text_ids), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            windows = _gather_windows(words, text_ids[batch], window_ids[batch])
            np.maximum.at(
                max_logits,
                text_ids[batch],
                compute_logits(
                    self.network, inputs.take(windows, axis=0), windows >= 0
                ),
            )
        return sigmoid(max_logits)


def fit(
    texts: pa.Array, labels: np.ndarray, prior: float, steps: int, seed: int = 0
) -> WindowModel:
    """Train on texts with boolean ``labels``, where ``prior`` is the population rate of label 1.

    Each step samples a class-balanced batch. If either class has no text with words, every window scores ``prior``.
    """
    rng = np.random.default_rng(seed)
    words = _tokenise_texts(texts)
    ngrams, ngram_offsets = _hash_ngrams(words.distinct)
    model = _init_model(words, labels, ngrams, ngram_offsets, rng)
    counts = _window_counts(words)
    class_indices = [
        np.flatnonzero((labels == label) & (counts > 0)) for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        model.network["output"][:], steps = 0, 0

    vocab_ids = model.entries(words.distinct)
    optimiser = Adam(model.network)
    targets = np.repeat(np.float32([0, 1]), TEXTS_PER_CLASS)
    for step in range(steps):
        text_ids = np.concatenate(
            [rng.choice(indices, TEXTS_PER_CLASS) for indices in class_indices]
        )
        batch_counts = counts[text_ids]
        batch_rows = offsets_to_row_indices(lengths_to_offsets(batch_counts))
        windows = _gather_windows(
            words,
            text_ids[batch_rows],
            concat_ranges(np.zeros_like(batch_counts), batch_counts),
        )

        unique_codes, local_codes = np.unique(
            np.append(windows, -1), return_inverse=True
        )
        unique_codes = unique_codes[1:]
        local_codes = local_codes[:-1].reshape(windows.shape) - 1
        ngram_counts = ngram_offsets[unique_codes + 1] - ngram_offsets[unique_codes]
        input_ids = np.where(
            rng.random(len(unique_codes)) < WORD_DROPOUT,
            len(model.vocabulary),
            vocab_ids[unique_codes],
        )
        batch_ngrams = ngrams[concat_ranges(ngram_offsets[unique_codes], ngram_counts)]
        batch_offsets = lengths_to_offsets(ngram_counts)
        inputs = model.embed(input_ids, batch_ngrams, batch_offsets)

        chunks = np.split(
            local_codes,
            range(WINDOWS_PER_BATCH, len(batch_rows), WINDOWS_PER_BATCH),
            axis=1,
        )
        logits = np.concatenate(
            [
                compute_logits(model.network, inputs[chunk], chunk >= 0)
                for chunk in chunks
            ]
        )
        sort_order = np.lexsort((logits, batch_rows))
        top_windows = local_codes[:, sort_order[np.cumsum(batch_counts) - 1]]
        grads, d_inputs = gradients(
            model.network,
            inputs[top_windows],
            top_windows >= 0,
            lambda logit: sigmoid(logit) - targets,
        )
        decay = 1 - step / steps
        optimiser.step(grads, NETWORK_RATE * decay)

        codes = top_windows[top_windows >= 0]
        updates = -EMBEDDING_RATE * decay * d_inputs[top_windows >= 0].clip(-1, 1)
        np.add.at(model.word_table.T, input_ids[codes], updates[:, :WIDTH])
        model.word_table[:, -1] = 0
        ngram_updates = np.repeat(
            updates[:, WIDTH:] / _ngram_norms(ngram_counts[codes]),
            ngram_counts[codes],
            axis=0,
        )
        np.add.at(
            model.gram_table.T,
            batch_ngrams[concat_ranges(batch_offsets[codes], ngram_counts[codes])],
            ngram_updates,
        )

    model.network["output_bias"] += np.log(prior / (1 - prior))
    return model


def _tokenise_texts(texts: pa.Array) -> Chunks:
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    words = split_words(
        pa.LargeStringArray.from_buffers(
            len(texts),
            pa.py_buffer(offsets),
            pa.py_buffer(BYTE_NORMALISATION_TABLE[data]),
        )
    )
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams at each position of each space-padded word. Return the hashes and per-word offsets."""
    padding = pa.scalar(" " * max(GRAM_SIZES), words.type)
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(padding, words, padding, pa.scalar("", words.type))
    )
    word_lengths = np.diff(offsets) - 2 * max(GRAM_SIZES)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    packed_bytes = uint64_view[
        concat_ranges(offsets[:-1] + max(GRAM_SIZES) - 1, word_lengths)
    ]
    hashes = np.empty((len(packed_bytes), len(GRAM_SIZES)), np.int32)
    for column, size in enumerate(GRAM_SIZES):
        hashes[:, column] = (
            packed_bytes & 256**size - 1
        ) * 0x9E3779B97F4A7C15 >> 64 - GRAM_BITS
    return hashes.ravel(), lengths_to_offsets(word_lengths * len(GRAM_SIZES))


def _ngram_norms(counts: np.ndarray) -> np.ndarray:
    """Return norms that scale long words down, floored so that one predictive n-gram can't dominate a short word."""
    return np.sqrt(np.maximum(counts, USUAL_GRAMS), dtype=np.float32)[:, None]


def _window_counts(words: Chunks) -> np.ndarray:
    lengths = np.diff(words.offsets)
    return (lengths > 0) - (-np.maximum(lengths - WINDOW, 0) // STRIDE)


def _gather_windows(
    words: Chunks, text_ids: np.ndarray, window_ids: np.ndarray
) -> np.ndarray:
    """Return the windows' word codes as (step, window), padded with -1. A text's last window is aligned to its end."""
    start = words.offsets[text_ids]
    end = words.offsets[text_ids + 1]
    positions = (
        np.maximum(np.minimum(start + window_ids * STRIDE, end - WINDOW), start)
        + np.arange(WINDOW)[:, None]
    )
    return np.where(positions < end, words.codes.take(positions, mode="clip"), -1)


def _init_model(
    words: Chunks,
    labels: np.ndarray,
    ngrams: np.ndarray,
    ngram_offsets: np.ndarray,
    rng: np.random.Generator,
) -> WindowModel:
    """Initialise embeddings to zero, except one feature seeded with count-based log-odds so that few labels suffice."""
    word_counts = np.zeros((2, len(words.distinct)))
    ngram_counts = np.zeros((2, 2**GRAM_BITS))
    for label, codes in _deduplicate_texts(words, labels):
        word_counts[label, codes] += 1
        # Count an n-gram for each distinct word containing it, so a stem becomes significant before its inflections do.
        np.add.at(
            ngram_counts[label],
            ngrams[
                concat_ranges(
                    ngram_offsets[codes],
                    ngram_offsets[codes + 1] - ngram_offsets[codes],
                )
            ],
            1.0,
        )

    doc_freq = word_counts.sum(axis=0)
    top_words = np.argsort(-doc_freq, kind="stable")[
        : min(MAX_WORDS, np.count_nonzero(doc_freq >= MIN_WORD_TEXTS))
    ]
    word_table = np.zeros((WIDTH, len(top_words) + 1), np.float32)
    gram_table = np.zeros((WIDTH, 2**GRAM_BITS), np.float32)
    word_table[0, :-1], gram_table[0] = (
        _significant_log_odds(word_counts)[top_words],
        _significant_log_odds(ngram_counts) / 2,
    )
    return WindowModel(
        words.distinct.take(top_words),
        word_table,
        gram_table,
        init_weights(2 * WIDTH, UNITS, rng),
    )


def _deduplicate_texts(
    words: Chunks, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's label and distinct words, skipping near-duplicates, which would inflate word significance.

    Near-duplicates share a label and a MinHash sketch: the three smallest hashes of their word bigrams.
    """
    is_rare = np.bincount(words.codes) < len(labels)
    seen = set()
    for label, codes in zip(
        labels.astype(int), np.split(words.codes.astype(np.uint32), words.offsets[1:-1])
    ):
        bigram_hashes = codes[1:] * 0x9E3779B1 ^ codes[:-1] * 0x85EBCA6B
        sketch = np.unique(bigram_hashes[is_rare[codes[1:]]])[:3].tobytes()
        if not sketch or (label, sketch) not in seen:
            seen.add((label, sketch))
            yield label, np.unique(codes)


def _significant_log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's excess log-odds for label 1 from its per-label counts, or 0 if not significant."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    class_share = totals / totals.sum()
    statistic = 2 * (
        counts
        * np.log(
            np.maximum(counts, 1) / (np.maximum(counts.sum(axis=0), 1) * class_share)
        )
    ).sum(axis=0)
    log_negative, log_positive = np.log(counts / class_share + 2)
    return np.where(
        statistic > SIGNIFICANCE_THRESHOLD,
        np.maximum(log_positive - log_negative - IDLE_LOG_ODDS, 0),
        0,
    )
