"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding."""

from __future__ import annotations

import numpy as np

from shelfscan.llm.words import salt_hashes, mix64

# Number of features sampled per batch, regardless of text length.
_STRIDE = 128


class WeightedMinHashSampler:
    """Draws samples whose collision probability for two weighted sets equals their weighted Jaccard similarity.

    Random values are derived from each feature's hash, so no feature lookup table is needed.
    """

    def __init__(self, n_samples: int, seed: int = 0):
        keys = mix64(
            np.arange(1, 10 * n_samples + 1, dtype=np.uint64) + np.uint64(seed << 32)
        )
        self._low_keys, self._high_keys = (keys.astype(np.uint32) | 1).reshape(
            2, 5, n_samples, 1
        )
        self._samples = np.arange(n_samples)

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Return five uniform values in (0, 1) per sample and feature."""
        bits = self._low_keys * features.astype(np.uint32)
        bits ^= self._high_keys * (features >> np.uint64(32)).astype(np.uint32)
        bits >>= 8
        bits |= 1
        return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected feature and its quantized weight for each sample. Weights must be positive."""
        min_log_a = np.full(len(self._samples), np.inf, np.float32)
        signature = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(features), _STRIDE):
            batch = features[start : start + _STRIDE]
            log_weights = np.log(weights[start : start + _STRIDE])
            u1, u2, u3, u4, beta = self._uniforms(batch)
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            steps = np.floor(log_weights.astype(np.float32) / r + beta)
            log_a = np.log(c) - r * (steps - beta + 1)
            best_idx = log_a.argmin(axis=1)
            batch_min = log_a[self._samples, best_idx]
            best_steps = steps[self._samples, best_idx].astype(np.int64)
            signature = np.where(
                batch_min < min_log_a,
                salt_hashes(batch[best_idx], best_steps),
                signature,
            )
            min_log_a = np.minimum(min_log_a, batch_min)
        return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band. Two signatures share a key if all their samples in that band match."""
    return (
        salt_hashes(signature, np.arange(len(signature)))
        .reshape(n_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )
