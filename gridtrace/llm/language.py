"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions and labels every
position; a document's probabilities are the mean over all its positions.  It
is trained in numpy by backpropagation through time on a bounded sample of
excerpts, and every byte of every text is labelled when predicting.  Windows of
many documents run side by side, so a long text costs no more per byte.

Defined results: a text that is NULL or has no letter is ``und`` with score 0,
and so is every text when there is nothing to learn from; rows without a
language are not learned from; repeated rows get the same answer; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.llm.bytetext import TextBlock, text_blocks

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 300
EXCERPT_CHARS = 600
WINDOW = 64
HIDDEN = 8
BLOCK_BYTES = 1 << 20

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(n_languages: int, hidden: int = HIDDEN, seed: int = 5) -> Weights:
    """``w``: byte -> gate inputs per direction; ``u``: state -> gates; ``v``, ``c``: both states -> languages."""
    draw = np.random.default_rng(seed)
    return {"w": draw.normal(0, 0.3, (2, 256, 3 * hidden)).astype("f4"),
            "u": draw.normal(0, hidden ** -0.5, (2, hidden, 3 * hidden)).astype("f4"),
            "v": draw.normal(0, 0.3, (2 * hidden, n_languages)).astype("f4"), "c": np.zeros(n_languages, "f4")}


def forward(weights: Weights, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Language probabilities at every position of ``windows`` (time, row); with ``keep`` also what training needs."""
    steps, rows = windows.shape
    hidden = weights["u"].shape[1]
    both = np.stack([windows, windows[::-1]])
    state, states, trace = np.zeros((2, rows, hidden), "f4"), np.empty((steps, 2, rows, hidden), "f4"), []
    for t in range(steps):
        given = np.stack([weights["w"][d][both[d, t]] for d in (0, 1)])
        carried = state @ weights["u"]
        gates = _sigmoid(given[..., :2 * hidden] + carried[..., :2 * hidden])
        keep_old, reset = gates[..., :hidden], gates[..., hidden:]
        new = np.tanh(given[..., 2 * hidden:] + reset * carried[..., 2 * hidden:])
        if keep:
            trace.append((state, keep_old, reset, new, carried[..., 2 * hidden:]))
        state = new + keep_old * (state - new)
        states[t] = state
    joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
    logits = joined @ weights["v"] + weights["c"]
    p = np.exp(logits - logits.max(-1, keepdims=True))
    p /= p.sum(-1, keepdims=True)
    return p, [joined, both, trace]


def gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Backpropagation through time of the mean cross entropy over all positions."""
    p, (joined, both, trace) = forward(weights, windows, keep=True)
    steps, rows = windows.shape
    hidden = weights["u"].shape[1]
    error = p
    error[:, np.arange(rows), labels] -= 1
    error /= steps * rows
    back = {"v": np.einsum("trh,trl->hl", joined, error), "c": error.sum((0, 1)), "u": np.zeros_like(weights["u"])}
    into = error @ weights["v"].T
    into = np.stack([into[..., :hidden], into[::-1, :, hidden:]], axis=1)
    given, d_state = np.empty((2, steps, rows, 3 * hidden), "f4"), np.zeros((2, rows, hidden), "f4")
    for t in reversed(range(steps)):
        state, keep_old, reset, new, carried = trace[t]
        d_state = d_state + into[t]
        d_new = d_state * (1 - keep_old) * (1 - new ** 2)
        d_keep = d_state * (state - new) * keep_old * (1 - keep_old)
        d_reset = d_new * carried * reset * (1 - reset)
        d_carried = np.concatenate([d_keep, d_reset, d_new * reset], axis=-1)
        given[:, t] = np.concatenate([d_keep, d_reset, d_new], axis=-1)
        back["u"] += state.transpose(0, 2, 1) @ d_carried
        d_state = d_state * keep_old + d_carried @ weights["u"].transpose(0, 2, 1)
    seen = np.eye(256, dtype="f4")
    back["w"] = np.stack([seen[both[d].ravel()].T @ given[d].reshape(-1, 3 * hidden) for d in (0, 1)])
    return back


def train(texts: list[bytes], labels: np.ndarray, n_languages: int, rounds: int = 250, rows: int = 128,
          rate: float = 0.02, seed: int = 5) -> Weights:
    """Fit the network on windows drawn from the texts, as many of each language."""
    draw, weights = np.random.default_rng(seed), new_weights(n_languages, seed=seed)
    padded = [np.frombuffer(t.ljust(WINDOW), np.uint8) for t in texts]
    members = [np.flatnonzero(labels == c) for c in range(n_languages)]
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, rounds + 1):
        language = draw.integers(n_languages, size=rows)
        windows = []
        for c in language:
            text = padded[draw.choice(members[c])]
            start = draw.integers(len(text) - WINDOW + 1)
            windows.append(text[start:start + WINDOW])
        for k, g in gradients(weights, np.stack(windows, axis=1), language).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            weights[k] = (weights[k] - rate * (1 - step / (rounds + 1)) * (mean[k] / (1 - 0.9 ** step))
                          / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype("f4")
    return weights


def document_probabilities(weights: Weights, block: TextBlock, rows: int = 2048) -> np.ndarray:
    """Mean probabilities over all bytes of each document."""
    sizes = np.diff(block.offsets)
    n_windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(block)), n_windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    start = block.offsets[owner] + nth * WINDOW
    filled = np.minimum(block.offsets[owner + 1] - start, WINDOW)
    total = np.zeros((len(block), len(weights["c"])))
    steps = np.arange(WINDOW)[:, None]
    for at in range(0, len(owner), rows):
        some = slice(at, at + rows)
        inside = steps < filled[some]
        windows = np.where(inside, block.data[np.minimum(start[some] + steps, len(block.data) - 1)], 32)
        p, _ = forward(weights, windows)
        np.add.at(total, owner[some], np.einsum("trl,tr->rl", p, inside.astype("f4")))
    return total / np.maximum(sizes, 1)[:, None]


def identify_languages(docs: DataFrame, may_learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``doc_id, lang_pred, score`` for all documents, trained on rows where ``may_learn`` holds.

    The sample holds up to ``per_language`` excerpts of each language, taken by hash.
    """
    pick = F.xxhash64("doc_id")
    spot = F.pmod(pick, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    order = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "excerpt"))
    sample = (docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                  .select("lang", pick.alias("pick"), F.substring("text", spot, F.lit(EXCERPT_CHARS)).alias("excerpt"))
                  .withColumn("n", order).where(F.col("n") <= per_language).orderBy("lang", "n").collect())
    languages = sorted({row["lang"] for row in sample})
    weights = train([row["excerpt"].encode() for row in sample],
                    np.array([languages.index(row["lang"]) for row in sample]), len(languages)) if languages else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], BLOCK_BYTES):
                texts = batch["text"].slice(block.first, len(block)).to_pylist()
                named, score = [UNKNOWN] * len(block), np.zeros(len(block))
                if weights:
                    p = document_probabilities(weights, block)
                    for i, text in enumerate(texts):
                        if text and any(map(str.isalpha, text)):
                            named[i], score[i] = languages[int(p[i].argmax())], min(float(p[i].max()), 1.0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)), pa.array(named),
                                                  pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
