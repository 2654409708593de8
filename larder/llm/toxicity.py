"""Toxicity of texts, learnt from labelled ones with embeddings of character n-grams.

A word is the average of the vectors of its character n-grams, a passage the
average of its words, and a linear softmax turns a passage into odds of being
toxic. Passages are short, so that one word is not drowned by its neighbours. Unseen misspellings and inflections share n-grams, and so vectors, with
the words seen in training. A text's odds are the sum of its passages' odds, so
one clearly abusive passage is enough. Every passage adds a little, however
harmless, so beyond ``TYPICAL`` passages the odds are divided by their number:
a text must not seem toxic for its length. Vectors and softmax are trained
together on whole texts with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larder.llm import arrays

LETTERS = arrays.byte_class((ord("a"), ord("z")), (0x80, 0xFF))
#: Lengths of the character n-grams, in bytes.
GRAMS = (3, 4, 5)
#: Vectors that the n-grams share by their hash.
BUCKETS = 1 << 18
#: Consecutive words that make a passage.
PASSAGE = 2
#: Passages of an ordinary text.
TYPICAL = 200


@dataclass(frozen=True)
class Features:
    """Passages of texts as words and n-gram buckets.

    ``grams`` and ``gram_word`` list each n-gram's bucket and word;
    ``word_passage`` each word's passage, ``passage_text`` each passage's text.
    """

    grams: np.ndarray
    gram_word: np.ndarray
    word_passage: np.ndarray
    passage_text: np.ndarray
    word_hash: np.ndarray


def features(texts: pa.Array) -> Features:
    data, offsets = arrays.text_bytes(pc.utf8_lower(texts.fill_null("")))
    starts, ends = arrays.runs(LETTERS[data], offsets)
    spans = arrays.Spans(data)
    words = np.arange(len(starts))
    whole = spans.hash(starts, ends)
    buckets, owners = [whole], [words]
    owner = np.repeat(words, ends - starts)
    places = np.arange(len(owner)) + np.repeat(starts - np.cumsum(np.r_[0, ends - starts])[:-1], ends - starts)
    left = ends[owner] - places
    for n in GRAMS:
        inside = left >= n
        at = places[inside]
        buckets.append(spans.hash(at, at + n))
        owners.append(owner[inside])
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.searchsorted(starts, offsets[text])
    new = ((words - first) % PASSAGE == 0)
    passage = np.cumsum(new) - 1
    return Features((np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners),
                    passage, text[new], whole)


def crowding(passage_text: np.ndarray, texts: int) -> np.ndarray:
    """Per passage, what its text's length takes from its logit: hardly anything in short texts, in long ones as much as the sum gains."""
    return np.log1p(np.bincount(passage_text, minlength=texts) / TYPICAL)[passage_text]


@dataclass(frozen=True)
class Model:
    """Toxicity weight of each n-gram bucket (its vector times the softmax), and the bias of a passage."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic per text; that of no passage at all is 0."""
        f = features(texts)
        n = len(f.word_passage)
        words = np.bincount(f.gram_word, self.weights[f.grams], n) / np.maximum(np.bincount(f.gram_word, minlength=n), 1)
        m = len(f.passage_text)
        passages = np.bincount(f.word_passage, words, m) / np.maximum(np.bincount(f.word_passage, minlength=m), 1)
        passages += self.bias - crowding(f.passage_text, len(texts))
        odds = np.bincount(f.passage_text, np.exp(np.clip(passages, -30, 30)), len(texts))
        return odds / (1 + odds)


def train(texts: list[str], toxic: list[int], dims: int = 8, steps: int = 40, least: int = 3, prior: int = 30,
          seed: int = 0) -> Model:
    """Fit vectors and softmax together by gradient descent on the texts' log loss.

    The vectors start from how much more often an n-gram stands in toxic
    texts than in clean ones, drawn towards no difference by ``prior`` made-up
    observations; n-grams seen fewer than ``least`` times are left out.
    """
    labels = np.array(toxic, np.float64)
    if len(set(toxic)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 30.0 if labels.any() else -30.0)
    parts, done, passages = [], 0, 0
    for batch in arrays.slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"]), "text", 500_000):
        f = features(batch.column("text"))
        _, first, word = np.unique(f.word_hash, return_index=True, return_inverse=True)
        number = np.full(len(f.word_hash), -1)
        number[first] = np.arange(len(first))
        once = number[f.gram_word] >= 0
        parts.append((f.word_hash[first], word, f.grams[once].astype(np.int32), number[f.gram_word[once]],
                      f.word_passage + passages, f.passage_text + done))
        passages, done = passages + len(f.passage_text), done + len(batch)
    known, first, merged = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
    starts = np.cumsum([0, *(len(p[0]) for p in parts)])
    fresh = np.zeros(len(merged), bool)
    fresh[first] = True
    word = np.concatenate([merged[at + p[1]] for at, p in zip(starts, parts)])
    once = [fresh[at + p[3]] for at, p in zip(starts, parts)]
    grams = np.concatenate([p[2][k] for p, k in zip(parts, once)])
    owner = np.concatenate([merged[at + p[3][k]] for at, p, k in zip(starts, parts, once)])
    passage, text = np.concatenate([p[4] for p in parts]), np.concatenate([p[5] for p in parts])
    n, m = len(known), len(text)
    if not n:
        return Model(np.zeros(BUCKETS, np.float32), -30.0)

    pairs = np.unique(word * len(texts) + text[passage])
    bad = np.bincount(pairs // len(texts), labels[pairs % len(texts)], n)
    everywhere = np.bincount(pairs // len(texts), minlength=n)
    share = 1 / np.bincount(owner, minlength=n)[owner]
    often = np.bincount(grams, everywhere[owner], BUCKETS)
    ids = np.flatnonzero(often >= least)
    keep = often[grams] >= least
    grams, owner, share = np.searchsorted(ids, grams[keep]), owner[keep], share[keep]
    often, bad, rate = often[ids], np.bincount(grams, bad[owner], len(ids)), labels.mean()
    lean = np.log((bad / rate + prior) / ((often - bad) / (1 - rate) + prior))

    random = np.random.default_rng(seed)
    softmax = random.normal(0, 0.3, (dims, 2))
    toward = softmax[:, 1] - softmax[:, 0]
    vectors = random.normal(0, 0.01, (len(ids), dims)) + np.outer(lean, toward) / (toward @ toward) * 4
    bias = np.array([-5.0])
    per_word = 1 / np.bincount(passage, minlength=m)[passage]
    parameters, rates = (vectors, softmax, bias), (1.5, 0.3, 0.3)
    moves, norms = [np.zeros_like(p) for p in parameters], [0.0] * 3
    crowd = crowding(text, len(texts))
    for _ in range(steps):
        words = [np.bincount(owner, vectors[grams, k] * share, n) for k in range(dims)]
        means = np.stack([np.bincount(passage, w[word] * per_word, m) for w in words], 1)
        toward = softmax[:, 1] - softmax[:, 0]
        odds = np.exp(np.clip(means @ toward + bias[0] - crowd, -30, 30))
        total = np.bincount(text, odds, len(texts))
        slope = ((total / (1 + total) - labels) / len(texts) / np.maximum(total, 1e-12))[text] * odds
        pull = np.bincount(word, slope[passage] * per_word, n)
        gradients = (np.outer(np.bincount(grams, pull[owner] * share, len(ids)), toward),
                     np.stack([-(means.T @ slope), means.T @ slope], 1), np.array([slope.sum()]))
        for k, (p, g) in enumerate(zip(parameters, gradients)):
            moves[k] = 0.9 * moves[k] + 0.1 * g
            norms[k] = 0.9 * norms[k] + 0.1 * np.linalg.norm(g)
            p -= rates[k] * moves[k] / (norms[k] + 1e-12)
    weights = np.zeros(BUCKETS, np.float32)
    weights[ids] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Model(weights, float(bias[0]))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
        toxic_rows: int = 750, clean_rows: int = 1_500, longest: int = 200_000, average: int = 4_000) -> Model:
    """Train on a bounded sample of ``labelled``.

    At most ``toxic_rows`` rows labelled 1 and ``clean_rows`` labelled 0 are
    used, those with the lowest hash of their id and label, and fewer if they
    would have more than ``average`` characters per allowed row. No text of more
    than ``longest`` characters is used. These bound the driver's memory. Rows
    with a null text or label are not learnt from. Without any rows every
    text scores near 0.
    """
    usable = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    usable = usable.where((F.length("text") <= longest) & F.col("toxic").isin(0, 1))
    ranked = usable.withColumn("rank", F.xxhash64("id", "toxic"))
    texts, labels = [], []
    for label, rows in ((1, toxic_rows), (0, clean_rows)):
        ranks = ranked.where(F.col("toxic") == label).select("rank")
        last = ranks.orderBy("rank").limit(rows).agg(F.max("rank")).first()[0]
        chosen = ranked.where((F.col("toxic") == label) & (F.col("rank") <= last)).select("rank", "text")
        size = F.sum(F.length("text")).over(Window.orderBy("rank", "text"))  # over the few rows chosen
        for row in chosen.orderBy("rank", "text").limit(rows).withColumn("size", size).where(F.col("size") <= rows * average).collect():
            texts.append(row["text"])
            labels.append(label)
    return train(texts, labels)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` (double, 0 to 1), the probability that a text is toxic, judged on the whole text.

    Null and empty texts and texts without letters score 0. An existing
    column ``score`` is replaced; all other columns stay as they are.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in arrays.slices(whole, text_col)):
            yield batch.append_column("score", pa.array(shared.value.scores(batch.column(text_col)), pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))
