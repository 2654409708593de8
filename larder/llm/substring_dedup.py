"""Long passages that stand more than once in a corpus, found with sharded suffix arrays.

Two equal passages agree on their smallest n-gram hash, their anchor, and on
where it stands in them. Every possible beginning of a passage is therefore
assigned to one anchor, and equal passages meet in the shard of their anchor:

1. Beginnings that follow each other and share an anchor form a stretch. Only
   hashes of a stretch's anchor and bytes are compared at first. Anchors that
   stand once hold no repeats; stretches whose bytes are all equal are repeats.
2. Where stretches with one anchor differ, their bytes go to the anchor's
   shard, each variant once. The shard's suffix array, made by induced sorting,
   puts equal passages side by side, and the permuted common prefixes tell
   which beginnings share enough bytes with a neighbour.

All passages of a short range of beginnings have a core of bytes in common, so
a shard drops the ranges whose core stands only once before it sorts suffixes.
An anchor with very many variants is split the same way: each of its ranges
goes to the shard of its core. Where very many ranges share a core, narrower
ranges with longer cores tell them apart, so that no suffix array grows large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import arrays
from larder.llm.suffix_array import permuted_common_prefixes, suffix_array
from larder.llm.work import stored

#: Bytes of an anchor.
GRAM = 32
#: Beginnings in a range.
RANGE = 64
#: Variants beyond which an anchor is split over several shards.
MANY = 200
#: Bytes that a shard reads, about; its suffix arrays hold those in doubt.
SHARD_BYTES = 3_000_000
#: Bytes of a suffix array, about; sorting takes some 210 times as much memory.
ARRAY_BYTES = 750_000
_LOW = np.uint64((1 << 28) - 1)


def sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    left = np.minimum.accumulate(grid, 1).ravel()
    right = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def _stretches(length: int):
    """Stretches of beginnings with one anchor: place, size, the anchor's place and hash, and the hash of all bytes."""
    grams = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in arrays.slices(whole, "text")):
            data, offsets = arrays.text_bytes(batch.column("text"))
            if len(data) < length:
                continue
            spans = arrays.Spans(data)
            place = np.arange(len(data) - GRAM + 1)
            hashes = spans.hash(place, place + GRAM)
            # The last of equal grams wins, wherever the passage stands.
            ranked = (hashes & ~_LOW) | (_LOW - place.astype(np.uint64))
            anchor = (_LOW - (sliding_smallest(ranked, grams) & _LOW)).astype(np.int64)
            begins = np.arange(len(anchor))
            doc = np.repeat(np.arange(len(batch)), np.diff(offsets))[:len(anchor)]
            whole = begins + length <= offsets[doc + 1]
            begins, anchor, doc = begins[whole], anchor[whole], doc[whole]
            if not len(begins):
                continue
            first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])
            size = np.diff(np.r_[first, len(begins)])
            start, anchor, doc = begins[first], anchor[first], doc[first]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(doc)), pa.array(start - offsets[doc]), pa.array(size),
                pa.array(anchor - offsets[doc]), pa.array(hashes[anchor].view(np.int64)),
                pa.array(spans.hash(start, start + size - 1 + length).view(np.int64))],
                names=["id", "start", "size", "at", "anchor", "bytes"])

    return run, "id long, start long, size long, at long, anchor long, bytes long"


def _contexts(length: int):
    """Bytes of the stretches in doubt, under the key of their shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, doubts in zip(*(batch.column(c) for c in ("id", "text", "doubts"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                rows = []
                for d in doubts.as_py():
                    start, end, at = d["start"], d["start"] + d["size"], d["at"]
                    if not d["many"]:
                        rows.append((d["anchor"], start, end - start, at - start, data[start:end - 1 + length].tobytes()))
                        continue
                    for k in range((at - end + 1) // RANGE, (at - start) // RANGE + 1):
                        low, high = max(start, at - RANGE * k - RANGE + 1), min(end, at - RANGE * k + 1)
                        core = data[at - RANGE * k:at - RANGE * (k + 1) + 1 + length].tobytes()
                        key = int.from_bytes(hashlib.blake2b(core, digest_size=8, salt=k.to_bytes(8, "little", signed=True)).digest(), "little", signed=True)
                        rows.append((key, low, high - low, at - RANGE * k - low, data[low:high - 1 + length].tobytes()))
                key, start, size, lead, context = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array([doc.as_py()] * len(rows), pa.int64()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(lead, pa.int64()), pa.array(context, pa.binary())],
                    names=["key", "id", "start", "size", "lead", "context"])

    return run, "key long, id long, start long, size long, lead long, context binary"


def repeated_beginnings(contexts: list[bytes], sizes: list[int], length: int) -> list[np.ndarray]:
    """For each context, which of its first ``sizes`` bytes begin a passage that begins elsewhere in the shard too."""
    joined = np.frombuffer(b"\0".join([*contexts, b""]), np.uint8).astype(np.int32) + 2
    ends = np.cumsum([len(c) + 1 for c in contexts])
    joined[ends - 1] = 1
    text = np.r_[joined, np.int32(0)]
    order = suffix_array(text, 258)
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    long = permuted_common_prefixes(text, before, length) >= length
    long[before[long]] = True
    return [long[end - len(c) - 1:end - len(c) - 1 + n] for c, end, n in zip(contexts, ends, sizes)]


def _ranges(contexts: list[bytes], sizes: np.ndarray, leads: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Ranges of ``width`` beginnings: context, first beginning, end, core's place, and hashes of core and all bytes."""
    ends = np.cumsum([len(c) for c in contexts])
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(arrays.SLICE_BYTES, ends[-1], arrays.SLICE_BYTES)), len(contexts)])
    found = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        spans = arrays.Spans(np.frombuffer(b"".join(contexts[first:last]), np.uint8))
        size, lead = sizes[first:last], leads[first:last]
        lowest = (lead - size + 1) // width
        count = lead // width - lowest + 1
        owner = np.repeat(np.arange(last - first), count)
        k = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count - lowest, count)
        begin = np.cumsum([0, *map(len, contexts[first:last - 1])])[owner]
        top = lead[owner] - width * k
        low, high = np.maximum(0, top - width + 1), np.minimum(size[owner], top + 1)
        core = spans.hash(begin + top, begin + top - width + 1 + length) + arrays.mix((k + 1).astype(np.uint64))
        found.append((owner + first, low, high, top, core, arrays.mix(core + spans.hash(begin + low, begin + high - 1 + length))))
    return tuple(map(np.concatenate, zip(*found)))


def search_shard(contexts: list[bytes], sizes: list[int], leads: list[int], length: int,
                 width: int = RANGE, most: int = ARRAY_BYTES) -> list[np.ndarray]:
    """As ``repeated_beginnings``, with suffix arrays over the ranges in doubt only.

    ``leads`` says where in each context its anchor stands. A range whose core
    stands once has no repeats, and one whose bytes all stand twice has nothing else.
    Ranges with one core share a suffix array of about ``most`` bytes; if they
    hold more, they are cut into ranges of half the width, whose cores are longer.
    """
    owner, low, high, top, core, whole = _ranges(contexts, np.array(sizes), np.array(leads), length, width)
    _, core, cores = np.unique(core, return_inverse=True, return_counts=True)
    _, first, whole, wholes = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    flags = [np.zeros(n, bool) for n in sizes]
    for piece in np.flatnonzero(wholes[whole] > 1):
        flags[owner[piece]][low[piece]:high[piece]] = True

    def mark(doubt: np.ndarray, search, *more) -> None:
        parts = [contexts[owner[p]][low[p]:high[p] - 1 + length] for p in doubt]
        for p, found in zip(doubt, search(parts, (high - low)[doubt].tolist(), *more)):
            flags[owner[p]][low[p]:high[p]] |= found

    doubt = first[np.bincount(core[first], minlength=len(cores))[core[first]] > 1]
    doubt = doubt[np.argsort(core[doubt], kind="stable")]
    together, size = [], 0
    for group in np.split(doubt, np.flatnonzero(np.diff(core[doubt])) + 1) if len(doubt) else ():
        n = int((high - low)[group].sum()) + len(group) * (length - 1)
        if n > most and width > 1:
            mark(group, search_shard, (top - low)[group].tolist(), length, width // 2, most)
            continue
        if together and size + n > most:
            mark(np.concatenate(together), repeated_beginnings, length)
            together, size = [], 0
        together.append(group)
        size += n
    if together:
        mark(np.concatenate(together), repeated_beginnings, length)
    return flags


def _shards(length: int):
    """Repeated beginnings as runs, searched in whole groups of contexts with one key."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        found = search_shard([r[5] for r in rows], [r[3] for r in rows], [r[4] for r in rows], length)
        ids, starts, ends = [], [], []
        for (_, doc, start, *_), flags in zip(rows, found):
            edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
            ids += [doc] * (len(edges) // 2)
            starts += (start + edges[::2]).tolist()
            ends += (start + edges[1::2]).tolist()
        arrays.return_memory()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, ends)], names=["id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "start", "size", "lead", "context"))):
                if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[5])
        if rows:
            yield search(rows)

    return run, "id long, start long, end long"


def _removed(length: int):
    """Spans of each text that repeated passages cover, and the digest of what remains."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
                spans, kept, last = [], hashlib.sha256(), 0
                for start, end in sorted((f["start"], f["end"] - 1 + length) for f in found.as_py() or ()):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                for span in spans:
                    kept.update(data[last:span["start"]])
                    last = span["end"]
                kept.update(data[last:])
                rows.append((len(data), spans, kept.hexdigest()))
            size, spans, digest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), pa.array(spans, kind),
                                              pa.array(digest, pa.string())], names=["id", "n_bytes", "spans", "kept_sha256"])

    return run, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept_sha256 string"


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Bytes covered by a passage of ``length`` bytes that begins anywhere else in the corpus too.

    Texts are UTF-8 bytes; null counts as empty. Passages stay within one
    text, may overlap, and are judged on the texts as given, so all copies of
    a passage are covered. Returns one row per text: ``id_col``, ``n_bytes``,
    ``spans`` (maximal covered runs as start and end, end exclusive) and
    ``kept_sha256``, the digest of the remaining bytes. Ids are integers and
    belong to one text; rows that repeat as a whole count as copies, and a text
    without an id is returned as it is. ``length`` must exceed 96.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    run, schema = _stretches(length)
    stretches = stored(texts.where(F.octet_length("text") >= length).where("id is not null").mapInArrow(run, schema), "stretches")

    twice = (stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("bytes").alias("low"), F.max("bytes").alias("high"))
             .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")))
    shared = stored(stretches.join(twice, "anchor"), "shared")
    kinds = (shared.where("differ").groupBy("anchor", "bytes")
             .agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "size", "at")).alias("row")))
    many = kinds.groupBy("anchor").agg((F.count("*") > MANY).alias("many"))
    kinds = stored(kinds.join(many, "anchor"), "kinds")
    copies = (shared.where("not differ").select("id", "start", "size")
              .union(shared.join(kinds.where("n > 1").select("anchor", "bytes"), ["anchor", "bytes"]).select("id", "start", "size")))

    doubts = (kinds.select("row.*", "anchor", "many").groupBy("id")
              .agg(F.collect_list(F.struct("start", "size", "at", "anchor", "many")).alias("doubts")))
    run, schema = _contexts(length)
    contexts = texts.hint("merge").join(doubts, "id").mapInArrow(run, schema)
    run, schema = _shards(length)
    found = contexts.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)

    repeats = stored(found.union(copies.select("id", "start", (F.col("start") + F.col("size")).alias("end"))), "repeats")
    run, schema = _removed(length)
    per_text = repeats.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return texts.hint("merge").join(per_text, "id", "left").mapInArrow(run, schema).withColumnRenamed("id", id_col)
