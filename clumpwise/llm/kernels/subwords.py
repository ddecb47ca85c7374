"""A linear classifier over averaged embeddings of hashed subwords (Joulin et al., 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.ragged import iter_strings

BUCKET_BITS = 17
DIMENSIONS = 16
MAX_SUBWORD = 4
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
BATCH_CHARS = 65_536
# A training example is a fixed number of snippets sampled across a text, each about two words long.
SNIPPETS, SNIPPET_SUBWORDS = 16, 32
SNIPPETS_PER_STEP = (1, 2, 4)
STEPS, BATCH = 600, 64
EMBEDDING_RATE, OUTPUT_RATE = 8.0, 0.1
# Fixed logit of the "unknown language" class. Subwords not seen in training contribute nothing to
# any language's logit, so this class scores highest for text in an unseen script.
UNKNOWN_LOGIT = 1.0
LABEL_SMOOTHING = 1e-3


def iter_subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character 1- to 4-grams, in ordered, bounded chunks."""
    for start in range(0, len(text), BATCH_CHARS):
        chunk = f" {text[start : start + BATCH_CHARS].lower()}{' ' * MAX_SUBWORD}"
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(codes.view("<U1"))
        # Treat combining accents and Indic vowel signs as part of the preceding letter.
        in_word = is_letter.copy()
        in_word[1:] |= is_letter[:-1] & (codes[1:] >= 0x300) & (codes[1:] < 0x2000)
        codes, n = codes * in_word, len(codes) - MAX_SUBWORD

        hashes = np.empty((n, MAX_SUBWORD), np.uint32)
        rolling_hash = np.full(n, HASH_MULTIPLIER)
        for k in range(MAX_SUBWORD):
            rolling_hash = (
                (rolling_hash ^ (rolling_hash >> 15)) + codes[k : k + n]
            ) * HASH_MULTIPLIER
            hashes[:, k] = rolling_hash
        is_subword = np.empty((n, MAX_SUBWORD), bool)
        is_subword[:, 0] = in_word[:n]
        is_subword[:, 1] = in_word[:n] | in_word[1 : n + 1]
        is_subword[:, 2] = in_word[1 : n + 1]
        is_subword[:, 3] = in_word[1 : n + 1] & in_word[2 : n + 2]
        yield np.compress(is_subword.ravel(), hashes.ravel()) >> (32 - BUCKET_BITS)


def snippets(docs: pa.Table) -> Columns:
    """Sample a fixed-size ``example`` from each text. Every text must contain a letter."""
    examples = []
    for text in iter_strings(docs["text"]):
        buckets = np.concatenate(list(iter_subword_buckets(text)))
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(buckets))
        indices = rng.integers(2**31, size=(SNIPPETS, 1)) + np.arange(SNIPPET_SUBWORDS)
        examples.append(
            buckets[indices % len(buckets)].tobytes() if len(buckets) else None
        )
    return {"example": pa.array(examples, pa.binary())}


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Return per-language probabilities; the remaining mass belongs to the unknown class."""
    max_logit = logits.max(axis=1, keepdims=True, initial=UNKNOWN_LOGIT)
    exp_logits = np.exp(logits - max_logit)
    return exp_logits / (
        exp_logits.sum(axis=1, keepdims=True) + np.exp(UNKNOWN_LOGIT - max_logit)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, one output vector per language, and score calibration parameters.

    The logits of a text of ``n`` subwords are scaled by ``sharpness * n / (n + half_length)``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Compute calibrated language probabilities from each text's mean embedding."""
        scale = self.sharpness * n_subwords / (n_subwords + self.half_length)
        return _softmax(mean_embeddings @ self.output * scale[:, None])

    def predict(self, docs: pa.Table) -> Columns:
        """Return each text's top language and its probability, or null and 0 if it has no letters."""
        totals = np.zeros((docs.num_rows, DIMENSIONS))
        counts = np.zeros(docs.num_rows)
        for row, text in enumerate(iter_strings(docs["text"])):
            for buckets in iter_subword_buckets(text):
                totals[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, 0
                )
                counts[row] += len(buckets)
        probs = self.probabilities(totals / np.maximum(counts, 1)[:, None], counts)
        predictions = pa.array(probs.argmax(axis=1), mask=counts == 0)
        score = probs.max(axis=1) * (counts > 0)
        return {"lang_pred": pa.array(self.languages).take(predictions), "score": score}


def train(
    languages: tuple[str, ...], examples: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Train with SGD on the cross-entropy loss, decaying the learning rate linearly to zero.

    Each step samples only a few snippets per example, so the model also learns short texts.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    for step in range(STEPS):
        lr_scale = 1 - step / STEPS
        rows = rng.integers(len(examples), size=BATCH)
        n_snippets = SNIPPETS_PER_STEP[step % len(SNIPPETS_PER_STEP)]
        snippet_indices = rng.integers(SNIPPETS, size=(BATCH, n_snippets))
        buckets = examples[rows[:, None], snippet_indices].reshape(BATCH, -1)
        mean_embeddings = embeddings[buckets].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ output)
        logit_grads[np.arange(BATCH), labels[rows]] -= 1

        example_updates = (
            logit_grads
            @ output.T
            * np.float32(lr_scale * EMBEDDING_RATE / buckets.shape[1])
        )
        flat_indices = buckets[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        subword_updates = np.broadcast_to(
            example_updates[:, None, :], flat_indices.shape
        )
        np.subtract.at(
            embeddings.ravel(), flat_indices.ravel(), subword_updates.ravel()
        )
        output -= lr_scale * OUTPUT_RATE / BATCH * mean_embeddings.T @ logit_grads
    return LanguageModel(languages, embeddings, output)


def calibrate(
    model: LanguageModel, examples: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes loss on held-out examples of varying length."""
    sizes = 2 ** np.arange(SNIPPETS.bit_length())
    snippet_embeddings = np.stack(
        [model.embeddings[example].mean(axis=1) for example in examples]
    )
    mean_embeddings = np.concatenate(
        [snippet_embeddings[:, :size].mean(axis=1) for size in sizes]
    )
    n_subwords = np.repeat(sizes * SNIPPET_SUBWORDS, len(examples))
    label_indices = np.arange(len(mean_embeddings)), np.tile(labels, len(sizes))

    def compute_loss(candidate: LanguageModel) -> float:
        nll = -np.log(
            candidate.probabilities(mean_embeddings, n_subwords) + np.finfo(float).tiny
        )
        return nll[label_indices].mean() + LABEL_SMOOTHING * nll.mean()

    candidates = (
        replace(model, sharpness=sharpness, half_length=half_length)
        for sharpness in np.geomspace(0.25, 4, 13)
        for half_length in np.geomspace(1, 256, 9)
    )
    return min(candidates, key=compute_loss)
