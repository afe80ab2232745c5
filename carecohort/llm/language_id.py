"""Language of texts by a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, the strongest
response of each filter in a window feeds a softmax over the languages. The
network is trained in numpy on a bounded sample. A text is cut into windows of
fixed length that cover all of it, and their evidence is averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.llm.samples import labelled_passages

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDED = 8
#: Labelled rows per language that training uses at most.
SAMPLE_PER_LANGUAGE = 1500
EPOCHS = 12
BATCH = 64
STEP = 0.01
#: Windows scored at once; small enough for the processor's cache.
SCORED_TOGETHER = 128
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


def windows(text: bytes) -> bytes:
    """The text, filled up with zero bytes to whole windows."""
    return text.ljust(-(-len(text) // WINDOW) * WINDOW, b"\0")


@dataclass
class ByteNetwork:
    """Weights: ``embed`` (256, e), ``filters`` by width (width * e, f), their biases, and the softmax layer."""

    languages: list[str]
    embed: np.ndarray
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """Filter responses looked up by pairs of bytes: for each width, one table per pair of its bytes."""
        tables = []
        for width, weights in zip(WIDTHS, self.filters):
            parts = self.embed @ weights.reshape(width, EMBEDDED, FILTERS)
            one = [p.astype(np.float32) for p in parts] + [np.zeros((256, FILTERS), np.float32)] * (width % 2)
            # the first byte of a pair is its low byte
            tables.append([(b[:, None] + a[None]).reshape(-1, FILTERS) for a, b in zip(one[::2], one[1::2])])
        return tables

    def evidence(self, data: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Scores (window, language) of whole windows of bytes."""
        found = []
        for at in range(0, len(data), SCORED_TOGETHER):
            part = np.pad(data[at : at + SCORED_TOGETHER], ((0, 0), (0, max(WIDTHS)))).astype(np.uint16)
            pairs = part[:, :-1] | part[:, 1:] << 8
            pooled = []
            for width, table, bias in zip(WIDTHS, tables, self.bias):
                total = table[0].take(pairs[:, :WINDOW], axis=0)
                for k, more in enumerate(table[1:], 1):
                    total += more.take(pairs[:, 2 * k : 2 * k + WINDOW], axis=0)
                while total.shape[1] > 1:
                    half = total.shape[1] // 2
                    total = np.maximum(total[:, :half], total[:, half:])
                pooled.append(np.maximum(total[:, 0] + bias, 0))
            found.append(np.concatenate(pooled, 1) @ self.out + self.out_bias)
        return np.concatenate(found) if found else np.empty((0, len(self.languages)))


def train(texts: list[bytes], labels: list[str], seed: int = 1) -> ByteNetwork:
    """Fits a network to labelled texts, of each of which the first window counts, by Adam on the cross-entropy."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    x = np.frombuffer(b"".join(windows(t[:WINDOW] or b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)
    x = np.pad(x, ((0, 0), (0, max(WIDTHS))))
    y = np.array([languages.index(n) for n in labels])
    params = [rng.normal(0, 0.5, (256, EMBEDDED))]
    params += [rng.normal(0, (w * EMBEDDED) ** -0.5, (w * EMBEDDED, FILTERS)) for w in WIDTHS]
    params += [np.zeros(FILTERS) for _ in WIDTHS]
    params += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    n = len(WIDTHS)
    first, second, steps = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), BATCH):
            rows = order[at : at + BATCH]
            grads = _gradients(params, x[rows], y[rows], n)
            steps += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= STEP * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
            params[0][0] = 0  # the filling has no meaning
    return ByteNetwork(languages, params[0], params[1 : n + 1], params[n + 1 : 2 * n + 1], params[-2], params[-1])


def _gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, n: int) -> list[np.ndarray]:
    embed, out, out_bias = params[0], params[-2], params[-1]
    rows = np.arange(len(x))
    vectors = embed[x]
    pooled, places = [], []
    for width, weights, bias in zip(WIDTHS, params[1 : n + 1], params[n + 1 : 2 * n + 1]):
        runs = np.concatenate([vectors[:, k : k + WINDOW] for k in range(width)], 2)
        response = runs @ weights
        place = response.argmax(1)
        places.append(place)
        pooled.append(np.take_along_axis(response, place[:, None], 1)[:, 0] + bias)
    hidden = np.concatenate(pooled, 1)
    active = np.maximum(hidden, 0)
    scores = active @ out + out_bias
    share = np.exp(scores - scores.max(1, keepdims=True))
    share /= share.sum(1, keepdims=True)
    share[rows, y] -= 1
    share /= len(x)
    back = (share @ out.T) * (hidden > 0)
    d_embed, d_filters, d_bias = np.zeros_like(embed), [], []
    for i, (width, weights, place) in enumerate(zip(WIDTHS, params[1 : n + 1], places)):
        g = back[:, i * FILTERS : (i + 1) * FILTERS]
        # only the strongest place of each filter passes the gradient on
        at = x[rows[:, None, None], place[:, :, None] + np.arange(width)]
        runs = embed[at].reshape(len(x), FILTERS, -1)
        d_filters.append(np.einsum("nf,nfe->ef", g, runs))
        d_bias.append(g.sum(0))
        np.add.at(d_embed, at, (g[:, :, None] * weights.T[None]).reshape(len(x), FILTERS, width, EMBEDDED))
    return [d_embed, *d_filters, *d_bias, active.T @ share, share.sum(0)]


def fit(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """A network for the languages in ``lang_col``, from at most ``per_language`` rows of each; None without any."""
    labels = docs.select(id_col, lang_col).where(F.col(lang_col).isNotNull())
    languages = sorted(r[0] for r in labels.select(lang_col).distinct().collect())
    rows = labelled_passages(docs.select(id_col, text_col), text_col, labels, id_col, lang_col, languages, per_language, WINDOW)
    rows = [r for r in rows if LETTER.search(r["text"])]
    return train([r["text"].encode() for r in rows], [r["label"] for r in rows]) if rows else None


def language(text: Column, network: ByteNetwork | None) -> Column:
    """Struct (lang, score) of a text: its likeliest language and that language's probability.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if there is no network.
    """
    schema = "lang string, score double"
    if network is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = network.tables()
        for texts in batches:
            lang, score = [], []
            for item in texts:
                text = item.as_py()
                if text is None or not LETTER.search(text):
                    lang.append(UNDETERMINED), score.append(0.0)
                    continue
                data = np.frombuffer(windows(text.encode()), np.uint8).reshape(-1, WINDOW)
                total = network.evidence(data, tables).mean(0)
                share = np.exp(total - total.max())
                lang.append(network.languages[int(share.argmax())])
                score.append(float(share.max() / share.sum()))
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, schema)(text)

