"""Language of texts by cross-parsing them with suffix automata of labelled text.

Each language has an automaton that accepts every substring of some labelled
text. A text is cut greedily into the longest phrases that the automaton
accepts; the language that needs the fewest phrases for its size explains the
text best. Many stretches of text are parsed side by side, one character of
each at a time, so the inner loop runs in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from larder.llm import arrays

#: Characters of a stretch; texts are parsed in such stretches, all of them.
STRETCH = 256
#: Distinct letters that automata tell apart; the rarer ones count as one.
LETTERS = 62


def automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions (state, symbol) of the suffix automaton of ``text``, -1 where there is none; state 0 is the start."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at, last = last, new
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at == -1:
            continue
        to = moves[at][symbol]
        if lengths[to] == lengths[at] + 1:
            links[new] = to
            continue
        copy = len(moves)
        moves.append(dict(moves[to]))
        links.append(links[to])
        lengths.append(lengths[at] + 1)
        links[to] = links[new] = copy
        while at != -1 and moves[at].get(symbol) == to:
            moves[at][symbol] = copy
            at = links[at]
    table = np.full((len(moves), symbols), -1, np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass(frozen=True)
class Model:
    """Automata of all languages in one table.

    ``symbol`` maps code points: 0 to what parts words, others to letters. The
    last symbol pads short stretches and leaves every state as it is.
    """

    languages: list[str]
    symbol: np.ndarray
    moves: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence per text."""
        low = [(t or "").lower() for t in texts]
        lengths = np.array([len(t) for t in low], np.int64)
        symbols = self.symbol[code_points(low)]
        owner = np.repeat(np.arange(len(low)), lengths)
        keep = (symbols > 0) | np.r_[False, (symbols[:-1] > 0) & (owner[1:] == owner[:-1])] if len(symbols) else symbols > 0
        lettered = np.bincount(owner[symbols > 0], minlength=len(low)) > 0
        symbols, owner = symbols[keep], owner[keep]
        sizes = np.bincount(owner, minlength=len(low))
        if not self.languages or not len(symbols):
            return ["und"] * len(low), np.zeros(len(low))
        parts = -(-sizes // STRETCH)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row = np.repeat(np.cumsum(parts) - parts, sizes) + place // STRETCH
        grid = np.full((STRETCH, parts.sum()), self.moves.shape[1] - 1, np.int64)
        grid[place % STRETCH, row] = symbols
        width = self.moves.shape[1]
        flat = self.moves.ravel()
        roots = self.roots[:, None]
        state = np.repeat(roots, grid.shape[1], 1)
        phrases = np.ones(state.shape, np.int32)
        for column in grid:
            to = flat[state * width + column]
            ended = np.nonzero(to < 0)
            phrases[ended] += 1
            again = flat[self.roots[ended[0]] * width + column[ended[1]]]
            to[ended] = np.where(again < 0, self.roots[ended[0]], again)
            state = to.astype(np.int64)
        texts_of = np.repeat(np.arange(len(low)), parts)
        cost = np.stack([np.bincount(texts_of, p, len(low)) for p in phrases]) * self.bits[:, None]
        ranked = np.sort(cost, 0)
        best = np.argmin(cost, 0)
        sure = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(self.languages) > 1 else np.ones(len(low))
        return ([self.languages[k] if ok else "und" for k, ok in zip(best, lettered)], np.where(lettered, sure, 0.0))


def train(samples: dict[str, str]) -> Model:
    """Build the automata from labelled text per language."""
    languages = sorted(samples)
    codes = {k: code_points([samples[k].lower()]) for k in languages}
    symbol = np.array([LETTERS + 1 if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint8)
    seen, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *codes.values()]), return_counts=True)
    letters = symbol[seen] > 0
    frequent = seen[letters][np.argsort(-counts[letters], kind="stable")][:LETTERS]
    symbol[frequent] = np.arange(1, len(frequent) + 1)
    tables, roots, sizes = [], [], []
    for language in languages:
        text = symbol[codes[language]]
        text = text[(text > 0) | (np.r_[0, text[:-1]] > 0)]
        table = automaton(text, LETTERS + 3)
        roots.append(sum(map(len, tables)))
        tables.append(np.where(table >= 0, table + roots[-1], -1))
        sizes.append(np.log2(len(text) + 2))
    moves = np.concatenate([np.zeros((0, LETTERS + 3), np.int32), *tables]).astype(np.int32)
    moves[:, -1] = np.arange(len(moves))
    return Model(languages, symbol, moves, np.array(roots, np.int64), np.array(sizes))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        rows: int = 200, chars: int = 40_000) -> Model:
    """Learn every language of ``labelled`` from a bounded sample.

    Per language the ``rows`` texts with the lowest hash of their id are
    taken and the automaton is built from ``chars`` characters of them, an
    equal share of each text at least 200 long. Rows with a null text or
    language are not learnt from.
    """
    each = max(200, chars // rows)
    usable = (labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
              .select(F.col(lang_col).alias("lang"), F.struct(F.xxhash64(id_col).alias("rank"),
                                                              F.substring(text_col, 1, 4 * each).alias("text")).alias("row")))
    # min_by-like pick with map-side partial results: a bounded list per language and task
    samples: dict[str, str] = {}
    for language in [r[0] for r in usable.select("lang").distinct().collect()]:
        picked = usable.where(F.col("lang") == language).select("row.*").orderBy("rank", "text").limit(rows).collect()
        samples[language] = " ".join(r["text"][:max(each, chars // max(1, len(picked)))] for r in picked)[:chars]
    return train(samples)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (double, 0 to 1: how much the second best language does worse).

    Null texts and texts without a letter are ``und`` with score 0. Existing
    columns of these names are replaced; all others stay as they are.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by languages and sample size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in arrays.slices(whole, text_col)):
            languages, scores = shared.value.predict(batch.column(text_col).to_pylist())
            yield (batch.append_column("lang_pred", pa.array(languages, pa.string()))
                   .append_column("score", pa.array(scores, pa.float64())))

    return docs.mapInArrow(run, StructType([
        *docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
