"""Token counts of a text's sections, taken from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the model
will see. Here each text is encoded once, every token keeps its byte span, and
the spans are joined to the section limits; a token that crosses a limit is
given to one section by a stated rule, so the counts add up to the text's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.llm.batches import characters_before
from adcredit.llm.tokens import encode, token_bytes

RULES = ("first", "last", "most")


def tokens_by_section(ends: np.ndarray, sizes: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens (of `sizes` bytes each) fall to the sections that end at byte `ends`.

    A token over a limit goes to the section of its first byte ('first'), of its
    last byte ('last'), or to the one with most of its bytes, the earlier of
    equals ('most').
    """
    stops = np.cumsum(sizes)
    starts = stops - sizes
    of_first = np.searchsorted(ends, starts, side="right")
    of_last = np.searchsorted(ends, stops - 1, side="right")
    owner = of_last.copy() if rule == "last" else of_first
    if rule == "most":
        for i in np.flatnonzero(of_first < of_last):
            limits = np.clip(ends[of_first[i] : of_last[i] + 1], starts[i], stops[i])
            owner[i] = of_first[i] + int(np.argmax(np.diff(limits, prepend=starts[i])))
    return np.bincount(owner, minlength=len(ends))


def section_tokens(
    text: Column | str, separator: str = "\n", rule: str = "first", vocabulary: str | None = None
) -> Column:
    """Sections of each text with their token counts: array of (section, start, stop, n_tokens).

    A section ends after each `separator`; start and stop count code points. A
    null or empty text has one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    mark = separator.encode()

    @F.arrow_udf("array<struct<section:int,start:bigint,stop:bigint,n_tokens:bigint>>")
    def count(column: pa.Array) -> pa.Array:
        found, limits = [], [0]
        for value in column:
            raw = (value.as_py() or "").encode()
            ends, at = [], raw.find(mark)
            while at >= 0 and at + len(mark) < len(raw):
                ends.append(at + len(mark))
                at = raw.find(mark, at + len(mark))
            ends = np.array([*ends, len(raw)])
            tokens = np.zeros(1, np.int64)
            if raw:
                tokens = tokens_by_section(ends, token_bytes(vocabulary)[encode(value.as_py(), vocabulary)], rule)
            stops = characters_before(np.frombuffer(raw, np.uint8), ends)
            found.append(np.stack([np.arange(len(ends)), np.append(0, stops[:-1]), stops, tokens]))
            limits.append(limits[-1] + len(ends))
        table = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        rows = pa.StructArray.from_arrays(
            [pa.array(table[0], pa.int32()), *map(pa.array, table[1:])], names=["section", "start", "stop", "n_tokens"]
        )
        return pa.ListArray.from_arrays(pa.array(limits, pa.int32()), rows)

    return count(text)


def count_section_tokens(documents: DataFrame, rule: str = "first") -> DataFrame:
    """One row per document and line: doc_id, section, start, stop, n_tokens."""
    return documents.select("doc_id", F.inline(section_tokens("text", rule=rule)))
