"""Documents packed into training sequences so that similar ones stand side by side.

Each document's tokens are hashed into a vector of a few dimensions, the
vectors are mapped to places on a Hilbert curve, and documents are laid end to
end in the order of the curve and cut into sequences. Neighbours on the curve
are neighbours in space, so a sequence holds related text, and only the very
last sequence is not full.

The order is global, yet no task sees more than its part: documents are dealt
to tasks by ranges of the curve, and the number of tokens before each range,
one number per range, tells a task where its first document begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as packed

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm import arrays
from larder.llm.work import stored

DIMS = 4
#: Bits of each dimension of the curve's grid.
BITS = 7
#: Tokens that one range of the curve holds, about; bounds what a task reads.
RANGE_TOKENS = 4_000_000
#: Text bytes whose words are looked up together.
TOKENIZED_BYTES = 1_500_000
#: Words whose tokens a Python worker remembers, about; bounds its memory.
KNOWN_WORDS = 200_000
#: Pieces of documents that a Python worker hands back at once; bounds the memory of both sides.
PIECES = 500


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates (Skilling's transform)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> bit & 1)
    return place


class WordTokens:
    """A tokenizer that remembers the tokens of the words it met last.

    For tokenizers whose tokens never hold or depend on white space, nor mix
    letters with punctuation: texts are cut at white space and before a mark
    behind a letter, and each distinct word is encoded once. Words of Latin
    letters, accented ones included, need no normalising but for their case,
    nor splitting, and go straight to the tokenizer's model, in its spelling.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.encode_special_tokens = True
        normalizer = self.encoder.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ\u00c0\u00de") == "az\u00e0\u00fe"
        #: How the model spells the small letters up to U+00FF that the normalizer leaves alone; byte-level models spell bytes.
        self.letters: dict[int, str] = {}
        for letter in filter(str.islower, map(chr, range(256))):
            parts = self.encoder.pre_tokenizer.pre_tokenize_str(letter) if self.encoder.pre_tokenizer else [(letter, None)]
            if len(parts) == 1 and (normalizer is None or normalizer.normalize_str(letter) == letter):
                self.letters[ord(letter)] = parts[0][0]
        self.plain = re.compile(f"(?:{'|'.join(map(chr, self.letters))})+").fullmatch
        self.known: dict[str, bytes] = {}
        self.latest: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        small = word.lower() if self.folds_case and (word.isascii() or max(word) <= "\u00ff") else word
        if not self.plain(small):
            ids = self.encoder.encode(word, add_special_tokens=False).ids
            spelled = packed(f"<{len(ids)}I", *ids)
        elif small != word:
            spelled = self.known.get(small) or self._encode(small)
        else:
            ids = [t.id for t in self.encoder.model.tokenize(word if word.isascii() else word.translate(self.letters))]
            spelled = packed(f"<{len(ids)}I", *ids)
        self.known[word] = spelled
        return spelled

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts one after another, each text's closed by ``end_id``, and how many each has."""
        if len(self.known) > KNOWN_WORDS:
            self.known = self.latest
        # The small form of U+0130 ends in a mark of its own, which belongs to the marks behind it.
        apart = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()), r"([^\PL\x{130}])([[:punct:]])", r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        spelled = [self.known.get(word) or self._encode(word) for word in distinct]
        self.latest = dict(zip(distinct, spelled))
        spelled.append(packed("<I", end_id))
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled)) // 4
        table = np.frombuffer(b"".join(spelled), "<u4")
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        # The end of a text is one more word, the last of the table.
        order = np.insert(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(per_text), len(spelled) - 1)
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - lengths), lengths)
        return table[places], np.diff(ends[np.cumsum(per_text + 1) - 1], prepend=0)


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The process's tokenizer, kept from task to task."""
    return WordTokens(tokenizer)


def _tokenize(tokenizer: str, end_id: int):
    """Tokens of each document with ``end_id`` behind them, and its hashed vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        signs = np.random.default_rng(11).normal(0, 1, (tokens.encoder.get_vocab_size() + 1, DIMS)).astype(np.float32)
        for batch in (part for whole in batches for part in arrays.slices(whole, "text", TOKENIZED_BYTES)):
            ids, counts = tokens.ids(batch.column("text"), end_id)
            ends = np.cumsum(counts)
            sums = np.add.reduceat(signs[np.minimum(ids, len(signs) - 1)], ends - counts)
            spots = sums.astype(np.float64) * (np.sqrt(np.minimum(counts, 256)) / counts)[:, None]
            bounds = pa.py_buffer(np.r_[0, ends * 4].astype(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.Array.from_buffers(pa.large_binary(), len(batch), [None, bounds, pa.py_buffer(ids)]).cast(pa.binary()),
                pa.array(counts, pa.int64()), *(pa.array(spots[:, k]) for k in range(DIMS))],
                names=["id", "ids", "n", *(f"x{k}" for k in range(DIMS))])

    return run, "id long, ids binary, n long, " + ", ".join(f"x{k} double" for k in range(DIMS))


def _placed(tokens: DataFrame, limits: list[tuple[float, float]], bounds: list[int], *also: str) -> DataFrame:
    """Documents with ``key``, their place on the curve, and ``part``, its range between ``bounds``.

    Documents at one place are spread by a hash of their id, so that a range
    can end between them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.array(limits).T
        for batch in batches:
            spots = np.stack([batch.column(f"x{k}").to_numpy(zero_copy_only=False) for k in range(DIMS)], 1)
            grid = np.clip((spots - low) / np.maximum(high - low, 1e-9) * (1 << BITS), 0, (1 << BITS) - 1)
            spread = arrays.mix(batch.column("id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64))
            key = (hilbert(grid) << 34) | (spread >> np.uint64(30)).astype(np.int64)
            part = np.searchsorted(np.array(bounds, np.int64), key, "right")
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(key, pa.int64()),
                                              *(batch.column(c) for c in ("id", "n", *also))],
                                             names=["part", "key", "id", "n", *also])

    columns = tokens.select("id", "n", *also, *[f"x{k}" for k in range(DIMS)])
    return columns.mapInArrow(run, StructType([StructField("part", LongType()), StructField("key", LongType()),
                                               *(tokens.schema[c] for c in ("id", "n", *also))]))


def _cut(length: int, begins: dict[int, int]):
    """Lay a range's documents end to end and cut them where sequences end.

    The pieces of a batch follow each other as its documents do, so they share its tokens and copy none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokens.cache_clear()  # the words that the worker remembers have served their purpose
        arrays.return_memory()
        part, at = None, 0
        for batch in filter(len, batches):
            where, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "n"))
            before = np.cumsum(n) - n
            firsts = np.flatnonzero(np.r_[True, where[1:] != where[:-1]])
            begin = np.array([at if where[i] == part else begins[where[i]] for i in firsts])
            starts = before + np.repeat(begin - before[firsts], np.diff(np.r_[firsts, len(n)]))
            part, at = where[-1], starts[-1] + n[-1]

            pieces = (starts + n - 1) // length - starts // length + 1
            doc = np.repeat(np.arange(len(n)), pieces)
            sequence = starts[doc] // length + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low = np.maximum(starts[doc], sequence * length)
            sizes = np.minimum((starts + n)[doc], (sequence + 1) * length) - low
            ids = batch.column("ids").cast(pa.binary())
            _, offsets, data = ids.buffers()
            bounds = np.frombuffer(offsets, np.int32)[ids.offset] + 4 * np.r_[0, np.cumsum(sizes)]
            cut = pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(doc)), *map(pa.array, (low - starts[doc], sizes, n[doc], sequence, low - sequence * length)),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), data])],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            yield from (cut.slice(k, PIECES) for k in range(0, len(cut), PIECES))

    return run, "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    A document's tokens are those of its whole text (none for null and empty)
    and ``end_id``. Returns per piece: ``id_col``, ``start`` (the document's
    tokens before it), ``length``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place there), and ``ids``, its tokens as little-endian
    unsigned 32-bit numbers. All sequences but the last are full; padding that
    one is left to the reader. Repeated rows and null ids are packed like any
    other. ``tokenizer_file`` is read on the driver; its tokens must neither
    depend on white space nor mix letters with punctuation.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        run, schema = _tokenize(file.read(), end_id)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tokens = stored(texts.mapInArrow(run, schema), "tokens")

    axes = [f"x{k}" for k in range(DIMS)]
    spread = tokens.agg(F.sum("n").alias("total"), *[f(x).alias(f"{f.__name__}_{x}") for x in axes for f in (F.avg, F.stddev_pop)]).first()
    if not spread["total"]:
        return tokens.select(F.col("id").alias(id_col), *[F.lit(0).cast("long").alias(c) for c in (
            "start", "length", "doc_tokens", "sequence_id", "offset")], "ids").where("false")
    limits = [(spread[f"avg_{x}"] - 2.5 * spread[f"stddev_pop_{x}"], spread[f"avg_{x}"] + 2.5 * spread[f"stddev_pop_{x}"]) for x in axes]
    parts = -(-spread["total"] // RANGE_TOKENS)
    bounds = []
    if parts > 1:
        keys = _placed(tokens, limits, [])
        bounds = sorted({int(b) for b in keys.approxQuantile("key", [k / parts for k in range(1, parts)], 0.2 / parts)})
    begins, before = {}, 0
    for row in _placed(tokens, limits, bounds).groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        begins[row["part"]], before = before, before + row["n"]  # one row per range
    run, schema = _cut(length, begins)
    return (_placed(tokens, limits, bounds, "ids").repartition(len(begins), "part").sortWithinPartitions("part", "key", "id")
            .select("part", "id", "n", "ids").mapInArrow(run, schema).withColumnRenamed("id", id_col))
