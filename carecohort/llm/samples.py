"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def bucket(id_col: str, parts: int) -> Column:
    """Remainder of the CRC-32 of an id written as text; NULL for a NULL id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def labelled_passages(
    docs: DataFrame, text_col: str, labels: DataFrame, id_col: str, label_col: str, classes: list, per_class: int, chars: int
) -> list[Row]:
    """(label, text) for at most ``per_class`` labelled ids of each class, with a passage of up to ``chars`` characters.

    Ids are drawn by hash, so a rerun draws the same. Only the drawn ids travel
    to the documents, whose text is read once; NULL and empty texts are left out.
    """
    ids = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label")).where("_id is not null")
    drawn = [ids.where(F.col("label") == c).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for c in classes]
    if not drawn:
        return []
    text = F.col(text_col)
    start = F.pmod(F.xxhash64(F.col("_id"), F.lit(7)), F.greatest(F.length(text) - chars + 1, F.lit(1))).cast("int") + 1
    found = docs.join(F.broadcast(reduce(DataFrame.union, drawn)), docs[id_col] == F.col("_id")).where(F.length(text) > 0)
    found = found.select("label", F.substring(text, start, F.lit(chars)).alias("text"))
    return sorted(found.limit(per_class * len(classes)).collect(), key=lambda r: (str(r["label"]), r["text"]))
