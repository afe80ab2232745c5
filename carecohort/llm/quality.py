"""Quality of texts by compression.

Text compresses better with a dictionary made from text like it. One zstandard
dictionary is built from good and one from bad labelled text; the difference of a
text's two compressed sizes, per byte, is turned into a probability by a logistic
curve fitted to labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.llm.samples import labelled_passages

#: Texts are compressed in pieces of this many bytes, so that the dictionary matters throughout a long one.
PIECE = 2048
DICTIONARY_BYTES = 64_000
LEVEL = 3
#: Labelled rows per class that fitting uses at most: half for the dictionary, half for the curve.
SAMPLE_PER_CLASS = 3000


@dataclass
class QualityModel:
    """Dictionaries by class (0 bad, 1 good) and the curve ``1 / (1 + exp(-(slope * difference + shift)))``."""

    dictionaries: dict[int, bytes]
    slope: float = 0.0
    shift: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for label in (0, 1):
            data = zstandard.ZstdCompressionDict(self.dictionaries[label])
            data.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False))
        return found


def difference(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes saved by the good dictionary over the bad one, per byte of text; 0 for an empty text."""
    bad, good = (c.compress for c in compressors)
    pieces = [text[at : at + PIECE] for at in range(0, len(text), PIECE)]
    return sum(len(bad(p)) - len(good(p)) for p in pieces) / max(1, len(text))


def dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:].ljust(8, b" ")


def curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic regression of ``y`` (0 or 1) on ``x``, by Newton's method with a light ridge."""
    scale = float(x.std()) or 1.0
    a = np.stack([x / scale, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a.T * (p * (1 - p))) @ a + 1e-3 * np.eye(2), a.T @ (p - y) + 1e-3 * w)
    return float(w[0] / scale), float(w[1])


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int = SAMPLE_PER_CLASS
) -> QualityModel | None:
    """A model from at most ``per_class`` texts of each label (0 or 1); None if a label has fewer than two texts."""
    rows = labelled_passages(docs.select(id_col, text_col), text_col, labels, id_col, label_col, [0, 1], per_class, PIECE)
    texts = {label: [r["text"].encode() for r in rows if r["label"] == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return None
    model = QualityModel({label: dictionary(t[::2]) for label, t in texts.items()})
    compressors = model.compressors()
    # every other text was left out of the dictionaries
    unseen = [(difference(t, compressors), label) for label in (0, 1) for t in texts[label][1::2]]
    model.slope, model.shift = curve(*np.array(unseen, float).T)
    return model


def quality(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is good. NULL counts as empty; without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in batches:
            x = np.array([difference(t.as_py() or b"", compressors) for t in texts], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.shift, -500, 500))))

    return F.arrow_udf(score, "double")(text.cast("binary"))
