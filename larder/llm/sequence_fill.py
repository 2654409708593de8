"""Documents packed whole into as few training sequences as possible.

Only a document longer than a sequence is cut. How well the pieces fill the
sequences depends on their lengths alone, and there are no more different
lengths than a sequence has tokens. So the plan is made from the number of
pieces of each length, whatever the size of the collection: the longest piece
left opens a sequence, and an index of the sums of one, two and three lengths
tells which pieces fill the rest exactly, as long as there are any left of
them. Where no such sum exists, the longest piece that fits goes in and the
search goes on for what remains. One such filling is repeated until one of its
lengths runs out.

Spark then numbers the pieces of each length, and the number of a piece tells
its sequence and its place there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm import arrays, packing
from larder.llm.work import stored


class LengthSums:
    """Which available lengths add up to a sum: one, two or three of them, the longest first.

    ``pairs[s]`` holds the longer length of a pair with the sum ``s`` and
    ``triples[s]`` the longest of three, 0 where there is none. An entry is
    checked when it is used and looked up anew if one of its lengths has run
    out; as lengths only run out, a 0 stays right.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        lengths = np.flatnonzero(left)
        self.pairs = np.zeros(len(left), np.int64)
        self.triples = np.zeros(len(left), np.int64)
        for longest in lengths:
            others = lengths[(lengths <= longest) & (lengths + longest < len(left))]
            self.pairs[others + longest] = longest
        sums = np.flatnonzero(self.pairs)
        for longest in lengths:
            self.triples[sums[sums + longest < len(left)] + longest] = longest

    def _enough(self, *lengths: int) -> bool:
        return all(self.left[length] >= lengths.count(length) for length in lengths)

    def pair(self, total: int) -> tuple[int, ...]:
        longest = int(self.pairs[total])
        if longest and not self._enough(longest, total - longest):
            some = self.left[:total + 1] > 0
            both = some & some[::-1]
            if total % 2 == 0 and self.left[total // 2] < 2:
                both[total // 2] = False
            found = np.flatnonzero(both[1:total])
            longest = self.pairs[total] = int(found[-1]) + 1 if len(found) else 0
        return (longest, total - longest) if longest else ()

    def triple(self, total: int) -> tuple[int, ...]:
        longest = int(self.triples[total])
        while longest:
            rest = self.pair(total - longest) if self.left[longest] else ()
            if rest and self._enough(longest, *rest):
                self.triples[total] = longest
                return (longest, *rest)
            below = np.flatnonzero((self.left[:longest] > 0) & (self.pairs[total - longest + 1:total + 1][::-1] > 0))
            longest = int(below[-1]) if len(below) else 0
        self.triples[total] = 0
        return ()

    def exact(self, total: int) -> tuple[int, ...]:
        return (total,) if self.left[total] else self.pair(total) or self.triple(total)


def plan(counts: Mapping[int, int], size: int) -> np.ndarray:
    """Fill sequences of ``size`` tokens with ``counts[length]`` pieces of each length.

    Returns rows (length, first, repeats, sequence, offset): from number
    ``first`` on, the pieces of that length go to ``repeats`` sequences in
    turn, from ``sequence`` on, at ``offset``; those after them go to the same
    sequences once more, one length further on. A row ends where the next one
    of its length begins.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    total = left.copy()
    sums = LengthSums(left)
    rows, sequence = [], 0
    for longest in range(size, 0, -1):
        while left[longest]:
            filling, gap = [longest], size - longest
            left[longest] -= 1
            while gap:
                found = sums.exact(gap)
                if not found:
                    fits = np.flatnonzero(left[1:gap + 1])
                    if not len(fits):
                        break
                    found = (int(fits[-1]) + 1,)
                for length in found:
                    left[length] -= 1
                filling += found
                gap -= sum(found)
            uses = Counter(filling)
            repeats = 1 + min(int(left[length]) // n for length, n in uses.items())
            offset = 0
            for length, n in uses.items():
                first = total[length] - left[length] - n
                left[length] -= n * (repeats - 1)
                rows.append((length, first, repeats, sequence, offset))
                offset += length * n
            sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def fill_sequences(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``size``, using few sequences.

    Sequences are numbered from 0, and their pieces stand side by side from
    offset 0. All rows are placed, repeated ones too; a null length or one out
    of range is refused. Columns named ``sequence_id`` or ``offset`` are
    replaced.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*columns, F.monotonically_increasing_id().alias("_row")), "pieces")
    part = F.shiftright("_row", 33).alias("_part")  # the task that wrote the row
    # One row per task and length; those of a length are then summed up to the number of its first piece in each task.
    groups = stored(rows.groupBy("length", part).agg(F.count("*").alias("_n")), "lengths")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).limit(size + 2).collect()}
    wrong = [length for length in counts if length is None or not 1 <= length <= size]
    if wrong:
        raise ValueError(f"pieces of length {wrong[0]} do not fit sequences of {size} tokens")
    slots = plan(counts, size)

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    numbered = (rows.select("*", part).withColumn("_nth", within).join(groups, ["length", "_part"])
                .select(*columns, (F.col("_before") + F.col("_nth") - 1).alias("_nth")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 48  # a piece's number within its length stays below
        keys = (slots[:, 0] << bits) + slots[:, 1]
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_nth"))
            _, first, repeats, sequence, offset = slots[np.searchsorted(keys, (length << bits) + nth, "right") - 1].T
            turn, along = np.divmod(nth - first, repeats)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence + along), pa.array(offset + turn * length)],
                                             names=[*columns, "sequence_id", "offset"])

    added = [StructField(c, LongType()) for c in ("sequence_id", "offset")]
    return numbered.mapInArrow(place, StructType([*pieces.select(*columns).schema.fields, *added]))


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The tokens of each document, cut every ``size`` tokens.

    A document's tokens are those of its whole text (none for null and empty)
    and ``end_id``. Returns per piece: ``id_col``, ``piece`` (its number from
    0), ``start`` (the document's tokens before it), ``length``, and ``ids``,
    its tokens as little-endian unsigned 32-bit numbers. Repeated rows and
    null ids are cut like any other. ``tokenizer_file`` is read on the driver;
    see ``packing.WordTokens`` for what the tokenizer must be like.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = packing.word_tokens(tokenizer)
        for batch in (part for whole in batches for part in arrays.slices(whole, "text", packing.TOKENIZED_BYTES)):
            ids, counts = words.ids(batch.column("text"), end_id)
            per_text = -(-counts // size)
            piece = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            length = np.minimum(np.repeat(counts, per_text) - piece * size, size)
            bounds = pa.py_buffer(np.r_[0, np.cumsum(length) * 4].astype(np.int64))
            cut_ids = pa.Array.from_buffers(pa.large_binary(), len(length), [None, bounds, pa.py_buffer(ids)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(counts)), per_text))), pa.array(piece, pa.int32()),
                pa.array(piece * size, pa.int64()), pa.array(length, pa.int64()), cut_ids], names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)
