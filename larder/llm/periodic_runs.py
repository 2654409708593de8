"""Periodic runs: stretches of text in which the same few words repeat over and over.

A run is a stretch of at least six words that holds its smallest period four
times or more and that no neighbouring word extends. Each of its words stands
in it four times at least, so a word that is rarer than that in its segment
belongs to no run and splits the segment; in the parts, other words have
become rare, and splitting goes on until nothing changes. Ordinary prose is
gone after a few turns. What is left is scanned lag by lag.

The scan of a lag compares sums of whole blocks as long as the lag, so all
lags of a segment of n words cost about n log n steps, and only blocks that
repeat are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import arrays

#: A run holds its period at least this often ...
COPIES = 4
#: ... and at least this many words.
SHORTEST = 6
#: Text bytes that are searched together; a longer text is searched alone.
SEARCHED_BYTES = 2_000_000

_STEP = 0x9E3779B97F4A7C15


def frequent_segments(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at words too rare for a run until no segment holds one.

    ``words`` and ``texts`` give the word and the text at each place. Returns
    the places that remain, in order, and the number of the segment of each.
    """
    places, segments = np.arange(len(words)), texts.astype(np.int64)
    while len(places):
        _, which, counts = np.unique(segments * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        kept = counts[which] >= COPIES
        left, old = places[kept], segments[kept]
        new = np.cumsum(np.r_[False, (np.diff(left) > 1) | (np.diff(old) > 0)]) if len(left) else old
        long = np.bincount(new, minlength=1)[new] >= SHORTEST if len(left) else np.zeros(0, bool)
        done = kept.all() and long.all()
        places, segments = left[long], new[long]
        if done:
            break
    return places, segments


def _same(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, going forwards (1) or backwards (-1)."""
    n, size = 0, 64
    while True:
        room = min(size, len(words) - b - n if step > 0 else a - n + 1)
        if room <= 0:
            return n
        i, j = a + step * n, b + step * n
        differ = words[i:i + room] != words[j:j + room] if step > 0 else (words[i - room + 1:i + 1] != words[j - room + 1:j + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return n + first
        n, size = n + room, size * 2


def scan_lags(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of segments laid end to end, the longest first.

    A word of its own must close each segment, so that no run crosses its end.
    """
    found: list[tuple[int, int, int]] = []
    with np.errstate(over="ignore"):
        codes = arrays.mix(words.astype(np.uint64) + np.uint64(_STEP))
        powers = np.full(len(words), _STEP, np.uint64)
        powers[:1] = 1
        sums = np.r_[np.uint64(0), np.cumsum(codes * np.multiply.accumulate(powers))]
    ends = np.cumsum(sizes)
    covered = np.zeros(len(words) + 1, np.int64)  # the furthest end of a run over each place
    for lag in range(1, int(sizes.max(initial=0)) // COPIES + 1):
        reach = ends[np.searchsorted(-sizes, -COPIES * lag, "right") - 1]
        blocks = np.diff(sums[:reach + 1:lag])
        repeats = blocks[1:] == blocks[:-1] * np.uint64(pow(_STEP, lag, 2**64))
        starts = np.flatnonzero(repeats[1:] & repeats[:-1]) * lag
        if len(starts):
            # A repeat within a run of a shorter period is that same run.
            starts = starts[covered[starts] < starts + 3 * lag]
        at = 0
        while at < len(starts):
            start = int(starts[at])
            first = start - _same(words, start - 1, start + lag - 1, -1)
            last = start + _same(words, start, start + lag, 1) + lag
            if last - first >= max(SHORTEST, COPIES * lag):
                found.append((first, last - first, lag))
                covered[first:last] = np.maximum(covered[first:last], last)
            at = max(at + 1, int(np.searchsorted(starts, last - lag)))
    return found


def _word_numbers(data: np.ndarray, inside: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each word, the same for the same bytes."""
    bounds = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    spelled = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    return spelled.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def runs_of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """How many words each text has, all runs as rows (text, start, length, period), and the texts without repeats."""
    data, offsets = arrays.text_bytes(texts)
    inside = arrays.NOT_SPACE[data]
    starts, ends = arrays.runs(inside, offsets)
    firsts = np.searchsorted(starts, offsets)
    counts = np.diff(firsts)
    words = _word_numbers(data, inside, ends - starts)
    places, segments = frequent_segments(words, np.repeat(np.arange(len(counts)), counts))

    runs = np.zeros((0, 4), np.int64)
    if len(places):
        sizes = np.bincount(segments)
        begins = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order] + 1  # with the word that closes the segment
        closing = np.cumsum(sizes) - 1
        origin = np.repeat(places[begins[order]] - (closing - sizes + 1), sizes) + np.arange(closing[-1] + 1)
        laid = words[np.minimum(origin, len(words) - 1)]
        laid[closing] = len(words) + np.arange(len(closing))
        found = np.array(scan_lags(laid, sizes), np.int64).reshape(-1, 3)
        start = origin[found[:, 0]]
        text = np.searchsorted(firsts, start, "right") - 1
        runs = np.stack([text, start - firsts[text], found[:, 1], found[:, 2]], 1)
        runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]

    kept = np.ones(len(words), bool)
    for text, start, length, period in runs.tolist():
        kept[firsts[text] + start + period:firsts[text] + start + length] = False
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    shown = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    owner = np.repeat(np.arange(len(counts)), counts)[kept]
    shown[ends[kept][:-1][owner[1:] == owner[:-1]]] = True  # one space before the next word kept
    bounds = np.r_[0, np.cumsum(shown, dtype=np.int64)][offsets]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(counts), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.where(inside, data, np.uint8(32))[shown])])
    return counts, runs, collapsed


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and the text that is left without their repeats.

    Words are what stands between ASCII white space. Returns per row of
    ``docs``: ``id_col``, ``n_words``, ``runs`` (structs of ``start``, the
    number of the run's first word from 0, ``length`` and ``period`` in words,
    by start, then period) and ``collapsed``, the words joined by one space,
    without those that any run holds after its first period. Null and empty
    texts have no words, no runs and an empty ``collapsed``; repeated rows and
    null ids are kept as they are.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in arrays.slices(whole, "text", SEARCHED_BYTES)):
            counts, runs, collapsed = runs_of_texts(batch.column("text"))
            fields = [pa.array(runs[:, k], pa.int64()) for k in (1, 2, 3)]
            bounds = pa.array(np.searchsorted(runs[:, 0], np.arange(len(counts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, fields=list(run_type))),
                collapsed.cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
