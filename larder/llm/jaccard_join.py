"""Near-duplicate texts by the Jaccard similarity of their word n-grams, without all-pairs work.

Parity-sketch join. A text's distinct shingles are dealt by their hash to the
words of a sketch, and those of one word are XORed together. The similarity
threshold bounds by how many shingles two linked texts of similar size can
differ. With more words than that, some word is untouched and equal in both, so
joining on single words per size band finds every linked pair. A second sketch,
in which every shingle flips one bit, differs in at most as many bits as the
sets do in shingles and rules out most other candidates; the rest are verified
on their exact sets.

Texts with equal shingle sets are folded into one representative first, so a
group of copies costs one row. In a group that shares a sketch word, texts are
verified against the group's smallest id first; only pairs that this leaves in
different components are compared further. Groups of near copies so stay
linear, and no link between components is lost. A phrase that very many texts
share would still bring them all together; sketches therefore have some words
to spare, and each text leaves out as many of its most common ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm import arrays
from larder.llm.work import components, stored

#: Texts compared with one text in one task; more are spread over further tasks.
PER_TASK = 2_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z are lower-cased, words end at white space."""
    data, offsets = arrays.text_bytes(texts)
    data = arrays.LOWER[data]
    starts, ends = arrays.runs(arrays.NOT_SPACE[data], offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes, per_text = arrays.windows(arrays.Spans(data).hash(starts, ends), counts, width)
    return [np.unique(part) for part in np.split(hashes, np.cumsum(per_text)[:-1])]


@lru_cache(maxsize=4096)
def band_limits(band: int) -> tuple[int, int]:
    """Smallest and largest set size of a size band; each band ends half as high again as it begins."""
    low = 1 if band == 0 else band_limits(band - 1)[1] + 1
    return low, low + low // 2


def bands_of(size: int, similarity: Fraction) -> list[int]:
    """The size bands in which a set meets every set that can be similar enough."""
    band = 0
    while band_limits(band)[1] < size:
        band += 1
    up, found = band + 1, [band]
    while size >= similarity * band_limits(up)[0]:
        found.append(up)
        up += 1
    return found


@lru_cache(maxsize=4096)
def band_words(band: int, similarity: Fraction) -> tuple[int, int]:
    """By how many shingles linked sets of a band can differ at most, and the words of its sketches.

    Besides the one word that stays untouched there are spare ones: about
    twice as many as get no shingle at all, and a few for common phrases.
    """
    low, high = band_limits(band)
    differ = int((1 - similarity) / (1 + similarity) * 2 * high)
    return differ, differ + 1 + int(2 * differ * np.exp(-low / max(differ, 1))) + differ // 4


def sketch(hashes: np.ndarray, band: int, similarity: Fraction) -> tuple[np.ndarray, np.ndarray, int]:
    """Join keys, with the band in their top byte, parity bits (as 64-bit numbers) and spare keys of a set in one size band.

    Linked sets have at least ``words - differ`` untouched words in common. So
    if every set leaves out one word fewer than that, beginning with those that
    most sets share, a common one remains: of the words that both sets leave
    out, one set's are among the other's. Empty words count as the most common
    and are left out here unless there are too many; the number of further
    keys that may go is returned last.
    """
    differ, words = band_words(band, similarity)
    word = (((hashes >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(word, return_index=True)  # hashes are sorted, and so are their words
    values = np.bitwise_xor.reduceat(hashes, first)
    spare = len(filled) - differ - 1
    if spare < 0:
        values = np.r_[values, np.zeros(words - len(filled), np.uint64)]
        filled = np.r_[filled, np.setdiff1d(np.arange(words), filled)]
    keys = (arrays.mix(values + arrays.mix(filled.astype(np.uint64))) >> np.uint64(8)) | np.uint64(band << 56)
    size = -(-words // 16) * 64
    bits = np.bincount((hashes % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return keys, np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64), max(spare, 0)


def _longs(parts: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32),
                                    np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))


def _sketches(width: int, similarity: Fraction):
    """Size and digests of each text's set, and its parity bits and number of spare keys per size band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in arrays.slices(whole, "text")):
            sets = shingle_sets(batch.column("text"), width)
            bands = [bands_of(len(s), similarity) if len(s) else [] for s in sets]
            made = [sketch(s, band, similarity)[1:] for s, own in zip(sets, bands) for band in own]
            bits = pa.StructArray.from_arrays([
                pa.array([band for own in bands for band in own], pa.int32()), _longs([bits for bits, _ in made]),
                pa.array([spare for _, spare in made], pa.int32())], ["band", "bits", "spare"])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([arrays.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, bands)]).astype(np.int32), bits),
            ], names=["id", "n_shingles", "set_a", "set_b", "sketches"])

    return run, "id long, n_shingles long, set_a long, set_b long, sketches array<struct<band: int, bits: array<long>, spare: int>>"


def _keys(width: int, similarity: Fraction):
    """Join keys of each text in all its size bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in arrays.slices(whole, "text")):
            keys = [np.concatenate([sketch(s, band, similarity)[0] for band in bands_of(len(s), similarity)])
                    if len(s) else s for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _longs(keys)], names=["id", "keys"])

    return run, "id long, keys array<long>"


def hamming(left: str, right: str) -> Column:
    """Number of differing bits of two equally long arrays of longs."""
    bits = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _verify(width: int, similarity: Fraction):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, base_set = None, None
        for batch in (part for whole in batches for part in arrays.slices(whole, "text")):
            links = []
            for a, b, hashes in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                                    shingle_sets(batch.column("text"), width)):
                if a == b:
                    base, base_set = a, hashes
                    continue
                assert a == base, "the text that others are compared with comes first"
                at = np.minimum(np.searchsorted(base_set, hashes), len(base_set) - 1)
                shared = int(np.count_nonzero(base_set[at] == hashes))
                if shared >= similarity * (len(base_set) + len(hashes) - shared):
                    links.append((a, b))
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return run


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough, on exact shingle sets.

    Each task streams through texts sorted behind the one they are compared
    with, so it holds two sets at a time; a text with many partners is
    repeated over several tasks.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(1 << 20)))
    many = dealt.groupBy("a").agg(F.ceil(F.count("*") / PER_TASK).alias("parts"))
    dealt = dealt.join(many, "a").withColumn("part", F.pmod("part", F.col("parts")))
    bases = many.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    rows = (dealt.select("a", "b", "part").union(bases)
            .join(texts.select(F.col("id").alias("b"), "text"), "b"))
    return (rows.select("a", "b", "part", "text").repartition("a", "part")
            .sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
            .mapInArrow(_verify(width, similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    similarity: str = "0.8") -> DataFrame:
    """Group the texts of ``docs`` that are linked by near-duplicate pairs.

    Two texts link when the Jaccard similarity of their distinct shingles of
    ``width`` words reaches ``similarity`` (a decimal number, as text, so that
    the comparison is exact). A text with fewer words has its whole word
    sequence as one shingle; null, empty and blank texts have none and link
    with nothing. Returns one row per id: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. Ids must be unique
    integers; rows with a null id are left out. Other columns are ignored.
    """
    limit = Fraction(similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    run, schema = _sketches(width, limit)
    sketches = stored(texts.mapInArrow(run, schema), "sketches")
    sets = ["n_shingles", "set_a", "set_b"]
    members = sketches.where("n_shingles > 0").select("id", *sets)
    first = stored(members.groupBy(*sets).agg(F.min("id").alias("first"), F.count("*").alias("copies")), "sets")

    only = first.where("copies > 1").select(*sets, "first")
    copies = members.join(only, sets).where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    copies = stored(copies, "copies")
    # The keys take more room than the texts, so they are made on the way to the join and not stored.
    run, schema = _keys(width, limit)
    keys = (texts.mapInArrow(run, schema).join(copies.select(F.col("b").alias("id")), "id", "left_anti")
            .select("id", F.explode("keys").alias("key")))
    alike = Window.partitionBy("key")
    groups = stored(keys.select("key", F.min("id").over(alike).alias("a"), F.max("id").over(alike).alias("top"),
                                F.count("*").over(alike).alias("n"), F.col("id").alias("b")).where("a < top").drop("top"), "groups")

    # |A xor B| <= (1 - s) / (1 + s) * (|A| + |B|) for linked sets, and their parity bits differ in no more.
    near = (hamming("bits", "bits2") * F.lit((1 + limit).numerator * (1 - limit).denominator)
            <= (F.col("n_shingles") + F.col("n_shingles2")) * F.lit((1 - limit).numerator * (1 + limit).denominator))
    inlined = sketches.select("id", "n_shingles", F.inline("sketches"))
    bits = inlined.drop("spare")
    tried = (groups.where("a <> b").groupBy("a", "b").agg(F.min(F.shiftrightunsigned("key", 56)).alias("band"))
             .join(bits.toDF("a", "n_shingles", "band", "bits"), ["a", "band"])
             .join(bits.toDF("b", "n_shingles2", "band", "bits2"), ["b", "band"]))
    tried = stored(tried.where(near).select("a", "b"), "pairs")
    links = stored(linked_pairs(tried, texts.hint("merge"), width, limit), "links")
    found = components(links)
    common = Window.partitionBy("b", "band").orderBy(F.desc("n"), "key")
    telling = (groups.select("b", F.shiftrightunsigned("key", 56).cast("int").alias("band"), "key", "n")
               .withColumn("place", F.row_number().over(common))
               .join(inlined.select(F.col("id").alias("b"), "band", "spare"), ["b", "band"]).where("place > spare"))
    apart = (telling.join(found.withColumnRenamed("node", "b"), "b", "left")
             .select("key", "b", F.coalesce("component_id", "b").alias("part")))
    split = apart.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = stored(apart.join(split.select("key"), "key")
                   .join(sketches.select(F.col("id").alias("b"), "n_shingles", "sketches"), "b")
                   .select("key", "b", "part", "n_shingles", F.filter(
                       "sketches", lambda s: s["band"] == F.shiftrightunsigned("key", 56))[0]["bits"].alias("bits")), "apart")
    rest = (apart.join(apart.toDF("key2", "b2", "part2", "n_shingles2", "bits2"),
                       (F.col("key") == F.col("key2")) & (F.col("part") != F.col("part2")) & (F.col("b") < F.col("b2")) & near)
            .select(F.col("b").alias("a"), F.col("b2").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = linked_pairs(stored(rest, "pairs"), texts, width, limit)
    found = components(links.union(more).union(copies))
    return (sketches.select(F.col("id"), "n_shingles")
            .join(found.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
