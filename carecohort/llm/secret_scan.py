"""Secrets in texts, found with DataFrame functions alone.

Three patterns name well-known forms: assignments to password-like names, cloud
access keys and long hexadecimal strings. Beside them, unnamed keys are found by
their randomness: a window slides over every candidate string, and the string
counts as a secret if the Shannon entropy inside some window passes the limit of
its character class. The characters of a window are counted once; sliding by one
character changes two counts, so the entropy is updated rather than summed anew,
and the time grows with the length of the string. Harmless strings of known forms
are allowed.

Spans are (kind, start, end) in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.llm.columns import let

ASSIGN_HEAD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kind, pattern of a match, what must hold for it to count. A match that fails is dropped but still consumes its text.
KINDS = (
    ("assign", ASSIGN_HEAD + r"[A-Za-z0-9+/_.=-]+", "^" + ASSIGN_HEAD + r"[A-Za-z0-9+/_.=-]{6,}$"),
    ("access", r"AKIA[A-Z0-9]{16,}", None),
    ("hex", r"[0-9a-f]{24,}", None),
)

WINDOW = 20
#: Character classes of candidate strings: name, pattern of the whole string, least entropy in bits of some window.
CLASSES = (
    ("hex", r"^[0-9a-fA-F-]+$", 3.0),
    ("letters", r"^[A-Za-z]+$", 3.8),
    ("one case", r"^([A-Z0-9]+|[a-z0-9]+)$", 3.4),
    ("alphanumeric", r"^[A-Za-z0-9]+$", 3.6),
    ("base64", r"^[A-Za-z0-9+/=_-]+$", 3.7),
)
#: Every run of key characters, whatever its mix: keys may have one case only.
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{%d,}" % WINDOW
#: Key characters by their code, from the first to the last in ASCII.
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1
#: Forms of harmless strings: UUIDs, times, version tags, numbers, words or numbers joined by hyphens, underscores or slashes.
#: Repeated groups take all they can and give nothing back, so that very long strings need no deep stack.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-].*$",
    r"^([A-Z]?[a-z]*|[A-Z]+|[0-9]+)([-_/=+]+([A-Z]?[a-z]*|[A-Z]+|[0-9]+)(?=[-_/=+]|$))++$",
    r"^[a-z]*[0-9]{0,4}([-_/=+]+[a-z]*[0-9]{0,4})++$",
    r"^([A-Z][a-z]+){2,}+[0-9]{0,4}$",
    r"^[a-z]+([A-Z][a-z]{2,})++[0-9]{0,4}$",
    r"^[0-9]+$",
)

SPAN = "array<struct<start:int,end:int,kind:string,rank:int>>"


def _spans(text: Column, pattern: str, kind: str, rank: int, holds) -> Column:
    """Spans of the matches of ``pattern`` for which ``holds(match)``; the gaps between matches give their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.transform(found, lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), m.alias("match")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank"))
        spans = F.when(holds(x["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(steps, begin, step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row of a string of key characters.

    With counts c of n characters the entropy is log2(n) - sum(c log2 c) / n, so
    only the terms of the leaving and the entering character change per step.
    """
    codes = F.transform(F.split(string, ""), lambda ch: F.ascii(ch) - FIRST_CODE)
    return let(codes, lambda c: _window_entropy(c, window))


def _window_entropy(codes: Column, window: int) -> Column:
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)
    first = F.slice(codes, 1, window)
    counts = F.aggregate(
        first,
        F.array_repeat(F.lit(0), CODES),
        lambda counted, code: F.transform(counted, lambda c, k: F.when(k == code, c + 1).otherwise(c)),
    )
    opening = lambda counted: F.aggregate(counted, F.lit(0.0), lambda total, c: total + term(c))
    begin = let(counts, lambda c: F.struct(c.alias("counts"), opening(c).alias("sum"), opening(c).alias("least")))

    def slide(state: Column, at: Column) -> Column:
        leaving, entering = F.get(codes, at - window), F.get(codes, at)
        left, come = F.get(state["counts"], leaving), F.get(state["counts"], entering)
        total = state["sum"] - term(left) + term(left - 1) - term(come) + term(come + 1)
        counted = F.transform(
            state["counts"], lambda c, k: F.when(k == leaving, c - 1).when(k == entering, c + 1).otherwise(c)
        )
        moved = F.struct(counted.alias("counts"), total.alias("sum"), F.least(state["least"], total).alias("least"))
        return F.when(leaving == entering, state).otherwise(moved)

    places = F.when(F.size(codes) > window, F.sequence(F.lit(window), F.size(codes) - 1)).otherwise(F.array().cast("array<int>"))
    size = F.size(first).cast("double")
    return F.aggregate(places, begin, slide, lambda s: F.log2(size) - s["least"] / size)


def _random_key(string: Column) -> Column:
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    return ~string.rlike("|".join(ALLOWED)) & (window_entropy(string) >= limit)


def base_spans(text: Column) -> Column:
    """Spans of the three named kinds, by start and then kind."""
    parts = [
        _spans(text, pattern, kind, rank, lambda m, h=holds: m.rlike(h) if h else F.lit(True))
        for rank, (kind, pattern, holds) in enumerate(KINDS)
    ]
    return _ordered(F.concat(*parts))


def entropy_spans(text: Column) -> Column:
    """Spans of kind ``entropy``: strings that are random by their character class's limit."""
    return _spans(text, CANDIDATE, "entropy", len(KINDS), _random_key)


def _ordered(spans: Column) -> Column:
    by = lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])
    back = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["rank"].alias("rank"))
    return F.transform(F.array_sort(F.transform(spans, by)), back)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) of every row: the named kinds' spans, and those with the entropy spans added.

    A NULL or empty text has none. Repeated rows give repeated results, other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), base_spans(text).alias("base"), entropy_spans(text).alias("entropy"))
    return found.select("id", "base", _ordered(F.concat("base", "entropy")).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; overlapping spans share one mark.

    Other texts, NULL and empty ones too, and all other columns stay as they are.
    """
    text = F.col(text_col)
    spans = _ordered(F.concat(base_spans(text), entropy_spans(text)))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        clear = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], clear, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    clean = lambda found: F.when(F.size(found) > 0, F.aggregate(found, begin, step, rest)).otherwise(text)
    return docs.withColumn(text_col, let(spans, clean))
