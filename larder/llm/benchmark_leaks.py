"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts are canonicalised into templates: numbers, units behind numbers and names
inside sentences become typed placeholders. As names are told by their capitals,
which a copy may have lost or put everywhere, each text is also read with its
names as plain words. The windows of consecutive template words of all benchmark
items are a hash table; a document's windows are joined with it as the document
is read. An item whose windows are mostly found is a
leak if its slots are filled consistently: one value of the item always
corresponds to one value of the document, as in a re-parameterised question.

The benchmark is the small side. It is sent to the tasks in blocks of bounded
size, as many as it takes, so documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from larder.llm import arrays

#: Characters of benchmark text that one block holds, about.
BLOCK_CHARS = 20_000_000
#: So many capitalised words in a row are a heading or a text in capitals, not names.
CAPITALS = 5
#: Units that count as such behind a number.
UNITS = ("cm dollars euros feet ft g grams h hours inches kg kilograms kilometers km l liters m meters miles min "
         "minutes ml mm mph percent pounds s seconds usd years").split()

WORD = arrays.byte_class((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
DIGIT = arrays.byte_class((ord("0"), ord("9")))
STOP = np.isin(np.arange(256), list(b".!?:;\n"))
SLOTS = NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = np.array([3, 5, 7], np.uint64)


def _unit_hashes() -> np.ndarray:
    data, offsets = arrays.text_bytes(pa.array(UNITS))
    return arrays.Spans(data).hash(offsets[:-1], offsets[1:])


def _changed(data: np.ndarray, starts: np.ndarray, folded: np.ndarray, folded_starts: np.ndarray) -> np.ndarray:
    """Whether case folding changed the first character of each word, as it does capitals of any alphabet."""
    lead = data[starts]
    out = lead != folded[folded_starts]
    for k, least in enumerate((0xC0, 0xE0, 0xF0), 1):
        longer = np.flatnonzero((lead >= least) & ~out)
        out[longer] = data[starts[longer] + k] != folded[np.minimum(folded_starts[longer] + k, len(folded) - 1)]
    return out


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of all texts its template code, the same with names as plain words, and its own hash; words per text.

    Case counts for telling names only; hashes are those of case-folded words.
    """
    data, offsets = arrays.text_bytes(texts)
    starts, ends = arrays.runs(WORD[data], offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    # Folding turns letters into letters, so the words stay the same in number and order.
    folded, folded_offsets = arrays.text_bytes(pa.array([(t or "").casefold() for t in texts.to_pylist()], pa.large_string()))
    folded_starts, folded_ends = arrays.runs(WORD[folded], folded_offsets)
    words = arrays.Spans(folded).hash(folded_starts, folded_ends)
    if not len(words):
        return words, words, words, counts
    first = np.zeros(len(words), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    stops = np.r_[0, np.cumsum(STOP[data])]
    opens = first | (stops[starts] > stops[np.r_[0, ends[:-1]]])
    number = DIGIT[data[starts]]
    behind = np.r_[False, number[:-1]] & ~first
    capital = _changed(data, starts, folded, folded_starts)
    row = np.cumsum(opens | ~(capital | number))
    name = capital & ~opens & (np.bincount(row, capital)[row] < CAPITALS)
    plain = words.copy()
    plain[np.isin(words, _unit_hashes()) & behind] = UNIT_SLOT
    plain[number] = NUMBER_SLOT
    return np.where(name & (plain == words), NAME_SLOT, plain), plain, words, counts


class Items:
    """Template windows of a block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str], width: int):
        self.ids, self.width = ids, width
        self.codes, plain, self.words, self.counts = templates(pa.array(texts, pa.large_string()))
        hashes, self.windows = arrays.windows(self.codes, self.counts, width)
        self.starts = np.cumsum(self.counts) - self.counts
        owner = np.repeat(np.arange(len(ids)), self.windows)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows)
        others, _ = arrays.windows(plain, self.counts, width)
        named = others != hashes
        hashes, owner, place = np.r_[hashes, others[named]], np.r_[owner, owner[named]], np.r_[place, place[named]]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.place = hashes[order], owner[order], place[order]
        self.seen = np.zeros(1 << 24, bool)
        self.seen[(hashes >> np.uint64(40)).astype(np.int64)] = True

    def leaks(self, texts: pa.Array, similarity: float) -> list[list[dict]]:
        """Per text the items it holds, with the share of their windows found and whether all slots are unchanged."""
        codes, plain, words, counts = templates(texts)
        hashes, windows = arrays.windows(codes, counts, self.width)
        others, _ = arrays.windows(plain, counts, self.width)
        starts = np.cumsum(counts) - counts
        named = np.flatnonzero(others != hashes)
        at, hashes = np.r_[np.arange(len(hashes)), named], np.r_[hashes, others[named]]
        likely = self.seen[(hashes >> np.uint64(40)).astype(np.int64)]
        at, hashes = at[likely], hashes[likely]
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        at, low, many = at[high > low], low[high > low], (high - low)[high > low]
        entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at = np.repeat(at, many)
        text = np.searchsorted(np.cumsum(windows), at, "right")
        place = at - (np.cumsum(windows) - windows)[text]
        item, own = self.owner[entry], self.place[entry]
        order = np.lexsort((place, own, item, text))
        hits = np.stack([text, item, own, place], 1)[order]
        hits = hits[np.r_[True, (hits[1:] != hits[:-1]).any(1)][:len(hits)]]
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(hits):
            return out
        pairs = np.flatnonzero(np.r_[True, (hits[1:, :2] != hits[:-1, :2]).any(1)])
        found = np.add.reduceat(np.r_[True, (hits[1:, :3] != hits[:-1, :3]).any(1)].astype(np.int64), pairs)
        ends = np.r_[pairs[1:], len(hits)]
        shares = found / self.windows[hits[pairs, 1]]
        for k in np.flatnonzero(shares >= similarity):
            own, place = hits[pairs[k]:ends[k], 2:].T
            t, item = hits[pairs[k], :2].tolist()
            span = slice(starts[t], starts[t] + counts[t])
            fits = [exact for offset in self.offsets(item, own, place, similarity)
                    if (exact := self.fit(item, offset, codes[span], words[span], similarity)) is not None]
            if fits:
                out[t].append({"item_id": self.ids[item], "overlap": float(shares[k]), "exact": any(fits)})
        return out

    def offsets(self, item: int, own: np.ndarray, place: np.ndarray, similarity: float) -> list[int]:
        """Where in a text the item may begin, given its windows ``own`` found at ``place``.

        These are all places with the required share of windows, also when
        words were put in or left out, so that the windows lie at several
        offsets: then the offset with most of them counts. If the windows are
        scattered over the text, it is the first offset with most of them.
        """
        shift = place - own
        order = np.argsort(shift, kind="stable")
        offsets, many = np.unique(shift, return_counts=True)
        needed, length = similarity * self.windows[item], self.counts[item]
        chosen = many >= needed
        low, high = np.searchsorted(offsets, offsets - length, "right"), np.searchsorted(offsets, offsets + length)
        sums = np.r_[0, np.cumsum(many)]
        for k in np.flatnonzero(~chosen & (sums[high] - sums[low] >= needed)):
            if many[k] == many[low[k]:high[k]].max():
                near = own[order[sums[low[k]]:sums[high[k]]]]
                chosen[k] = len(np.unique(near)) >= needed
        chosen[many.argmax()] = True
        return offsets[chosen].tolist()

    def fit(self, item: int, offset: int, codes: np.ndarray, words: np.ndarray, similarity: float) -> bool | None:
        """Whether no slot is changed where the item begins at word ``offset`` of a text; None if slots are filled inconsistently."""
        own = np.arange(max(0, -offset), min(int(self.counts[item]), len(words) - offset))
        mine, other = self.starts[item] + own, own + offset
        slot = np.isin(self.codes[mine], SLOTS)
        same = (self.codes[mine] == codes[other]) | (self.words[mine] == words[other])
        slots = list(zip(self.words[mine[slot & same]].tolist(), words[other[slot & same]].tolist()))
        values: dict[int, set] = defaultdict(set)
        back: dict[int, set] = defaultdict(set)
        for a, b in slots:
            values[a].add(b)
            back[b].add(a)
        if sum(len(values[a]) == len(back[b]) == 1 for a, b in slots) < similarity * len(slots):
            return None
        # A word between two that fit has taken the slot's place, also where capitals do not tell that it is a name.
        replaced = slot & ~same & np.r_[True, same[:-1]] & np.r_[same[1:], True]
        return not replaced.any() and all(a == b for a, b in slots)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Add ``leaks`` to ``docs``: an array of (``item_id``, ``overlap``, ``exact``), one per benchmark item in the text.

    An item leaks if at least ``similarity`` of its windows of ``width``
    template words stand in the text and as large a share of its slots is
    filled consistently; ``exact`` says that no slot was changed. Case does not
    matter, but changed names are only known as such where names alone are
    capitalised; elsewhere they count as changed words. Items with
    fewer words form one window; items and texts that are null or without
    words match nothing. Rows may repeat. An existing column ``leaks`` is
    replaced, all others stay as they are.
    """
    kind = "array<struct<item_id: bigint, overlap: double, exact: boolean>>"
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(kind))

    def searched(found: DataFrame, ids: list[int], texts: list[str]) -> DataFrame:
        block = found.sparkSession.sparkContext.broadcast((ids, texts))  # BLOCK_CHARS bounds it
        schema = StructType([*found.schema.fields[:-1], StructField("leaks", _parse_datatype_string(kind))])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*block.value, width)
            for batch in (part for whole in batches for part in arrays.slices(whole, text_col)):
                leaks = items.leaks(batch.column(text_col), similarity)
                before = batch.column("leaks")
                both = [a + b for a, b in zip(before.to_pylist(), leaks)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(both, before.type)], names=batch.schema.names)

        return found.mapInArrow(run, schema)

    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)).where(F.length(item_text_col) > 0)
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            out, ids, texts, size = searched(out, ids, texts), [], [], 0
    return searched(out, ids, texts) if ids else out
