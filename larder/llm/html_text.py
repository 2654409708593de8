"""Main text of web pages, chosen block by block by a recurrent network.

A page is read as a sequence of text blocks, each with its path of tags and
its words. A bidirectional LSTM labels every block with the whole page as
context, so a paragraph is judged by what stands around it and not by its own
markup alone. The network learns from pages that mark their article, or, if
there are none, from those that mark what is not part of it; its view of the
markup is partly hidden in training, so that it also reads pages that mark
less. Network and training are numpy.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Tags that stand inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
UNSEEN = ("script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe")
#: Elements, and words in class, id and role, that hold everything but an article's text.
ASIDE = frozenset("nav header footer aside form menu dialog ad ads advert advertisement banner comment comments cookie "
                  "disclaimer navigation newsletter notice notices promo related replies share sidebar social "
                  "sponsored subscribe".split())
MAIN = frozenset(("article", "main"))

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>?|<(" + "|".join(UNSEEN) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Beginnings of class names that tell what a page has elsewhere, or has not.
ABOUT = ("has-", "has_", "with-", "with_", "no-", "no_", "without-")

PATH, WORDS, EXTRA, HIDDEN = 48, 24, 5, 12
#: Blocks of a page that training reads: half from its beginning, half from its end.
TRAINED_BLOCKS = 400


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int
    marked: bool  # whether the markup makes it part of the article
    aside: bool  # whether the markup makes it part of something else


def _places(stack: list[tuple[str, tuple[str, ...]]]) -> tuple[bool, bool]:
    """Whether open elements put a block in an article, and whether in something beside it.

    Around the innermost article only tags count, as a page's wrappers are
    often named after what else they hold.
    """
    article = max((k for k, (_, names) in enumerate(stack) if not MAIN.isdisjoint(names)), default=-1)
    aside = any(tag in ASIDE for tag, _ in stack) or any(not ASIDE.isdisjoint(names) for _, names in stack[article + 1:])
    return article >= 0 and not aside, aside


def blocks(page: str) -> list[Block]:
    """Text blocks in page order; character references are decoded and white space is made single spaces."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    links = linked = 0

    def end() -> None:
        nonlocal linked
        if joined := " ".join(html.unescape("".join(text)).split()):
            out.append(Block(joined, tuple(dict.fromkeys(n for _, names in stack for n in names)), linked, *_places(stack)))
        text.clear()
        linked = 0

    for found in TOKEN.finditer(page):
        unseen, closing, tag, attributes = found.groups()
        if tag is None:
            if unseen is None and not found[0].startswith(("<!", "<?")):
                text.append(found[0])
                linked += len(found[0]) if links else 0
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            continue
        end()
        if closing:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not attributes.endswith("/"):
            if stack and stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                stack.pop()
            given = (name for m in NAMES.finditer(attributes) for name in next(filter(None, m.groups()), "").lower().split())
            names = (w for name in given if not name.startswith(ABOUT) for w in re.split(r"[\W_]+", name) if w)
            stack.append((tag, (tag, *names)))
    end()
    return out


def inputs(page: list[Block], hide: np.random.Generator | None = None) -> np.ndarray:
    """A row per block: hashed path, hashed words, and sizes. ``hide`` leaves out some names of the path."""
    x = np.zeros((len(page), PATH + WORDS + EXTRA))
    hidden = {n for n in sorted({n for b in page for n in b.path}) if hide is not None and hide.random() < 0.15}
    for row, block in zip(x, page):
        for name in block.path:
            if name not in hidden:
                row[crc32(name.encode()) % PATH] = 1
        words = block.text.split()
        for word in words:
            row[PATH + crc32(word.lower().encode()) % WORDS] += 1 / len(words)
        row[-5:] = (np.log1p(len(words)) / 5, block.linked / (len(block.text) + 1), block.text[-1] in ".!?",
                    "\N{COPYRIGHT SIGN}" in block.text, 1)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, keep: list | None = None) -> np.ndarray:
    """LSTM over axis 0 of ``x`` (step, page, input); ``keep`` collects what training needs."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    out = np.empty((*x.shape[:2], HIDDEN))
    for t, step in enumerate(x @ wx):
        z = step + h @ wh
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        before = c
        c = f * c + i * g
        if keep is not None:
            keep.append((i, f, o, g, before, c, h))
        h = o * np.tanh(c)
        out[t] = h
    return out


def _backward(dout: np.ndarray, x: np.ndarray, wh: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    dwx, dwh = np.zeros((x.shape[2], 4 * HIDDEN)), np.zeros_like(wh)
    dh = dc = np.zeros((x.shape[1], HIDDEN))
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, before, c, h = kept[t]
        dh = dh + dout[t]
        tanh = np.tanh(c)
        dc = dc + dh * o * (1 - tanh**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], 1)
        dwx += x[t].T @ dz
        dwh += h.T @ dz
        dh, dc = dz @ wh.T, dc * f
    return dwx, dwh


def _reversed(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each page's own steps in reverse order; what pads it stays behind them."""
    step = np.arange(len(x))[:, None]
    return x[np.where(step < sizes, sizes - 1 - step, step), np.arange(x.shape[1])]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), PATH + WORDS + EXTRA))
    for k, p in enumerate(pages):
        x[:len(p), k] = p
    return x, sizes


@dataclass
class Model:
    """Weights of both directions (input, recurrent) and of the output."""

    parameters: list[np.ndarray]

    def labels(self, pages: list[list[Block]], together: int = 64) -> list[np.ndarray]:
        """Per page, whether each of its blocks is main text. Pages of like size are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        wx, wh, vx, vh, last = self.parameters
        for rows in (order[k:k + together] for k in range(0, len(order), together)):
            x, sizes = _padded([inputs(pages[k]) for k in rows])
            back = _reversed(_forward(_reversed(x, sizes), vx, vh), sizes)
            score = np.concatenate([_forward(x, wx, wh), back], 2) @ last[:-1] + last[-1]
            for column, (k, size) in enumerate(zip(rows, sizes)):
                out[k] = score[:size, column] > 0
        return out


def train(pages: list[list[Block]], epochs: int = 30, batch: int = 32, seed: int = 0) -> Model:
    """Fit the network with Adam and back-propagation through whole pages.

    The pages that mark their article teach it. If none does, all teach it that
    everything is main text but links and what is marked as something else.
    Without any page it finds no main text at all.
    """
    random = np.random.default_rng(seed)
    width = PATH + WORDS + EXTRA
    p = [random.normal(0, 0.15, s) for s in ((width, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)) * 2] + [random.normal(0, 0.15, 2 * HIDDEN + 1)]
    pages = [page if len(page) <= TRAINED_BLOCKS else page[:TRAINED_BLOCKS // 2] + page[-TRAINED_BLOCKS // 2:] for page in pages if page]
    if not pages:
        return Model([w * 0 for w in p])
    marking = [page for page in pages if any(b.marked for b in page)]
    labels = [[b.marked if marking else not b.aside and 2 * b.linked < len(b.text) for b in page] for page in marking or pages]
    pages = marking or pages
    first, second = [np.zeros_like(w) for w in p], [np.zeros_like(w) for w in p]
    turn = 0
    for _ in range(epochs):
        order = random.permutation(len(pages))
        for rows in (order[k:k + batch] for k in range(0, len(order), batch)):
            x, sizes = _padded([inputs(pages[k], random) for k in rows])
            y = np.zeros(x.shape[:2])
            for column, k in enumerate(rows):
                y[:sizes[column], column] = labels[k]
            there = np.arange(len(x))[:, None] < sizes
            kept, kept_back = [], []
            turned = _reversed(x, sizes)
            h = np.concatenate([_forward(x, p[0], p[1], kept), _reversed(_forward(turned, p[2], p[3], kept_back), sizes)], 2)
            slope = (_sigmoid(h @ p[4][:-1] + p[4][-1]) - y) * there / there.sum()
            dh = slope[:, :, None] * p[4][:-1]
            gradients = [*_backward(dh[:, :, :HIDDEN], x, p[1], kept),
                         *_backward(_reversed(dh[:, :, HIDDEN:], sizes), turned, p[3], kept_back),
                         np.r_[np.einsum("tp,tph->h", slope, h), slope.sum()]]
            turn += 1
            for w, g, m, v in zip(p, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
    return Model(p)


def fit(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", rows: int = 300) -> Model:
    """Train on the ``rows`` pages with the lowest hash of their id, of any length; those that name an article go first."""
    named = F.col(html_col).rlike(r"(?i)<(article|main)\b|(class|id|role)\s*=[^>]*\b(article|main)\b")
    keyed = pages.where(F.length(html_col) > 0).select(F.struct((~named).alias("unnamed"), F.xxhash64(id_col).alias("hash")).alias("key"), html_col)
    # The keys are compared first, so that no more than the chosen pages leave the executors.
    last = keyed.select("key").orderBy("key").limit(rows).agg(F.max("key").alias("key")).first()["key"]
    if last is None:
        return train([])
    chosen = keyed.where(F.col("key") <= F.struct(F.lit(last["unnamed"]), F.lit(last["hash"]))).select(html_col).limit(rows)
    return train([blocks(r[0]) for r in chosen.collect()])


def extract_text(pages: DataFrame, model: Model, html_col: str = "html") -> DataFrame:
    """Add ``text`` to ``pages``: the blocks labelled as main text, in page order, joined by one space.

    Null and empty pages, and pages without any main text, have an empty
    text. An existing column ``text`` is replaced, all others stay as they are.
    """
    pages = pages.drop("text")
    shared = pages.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 500) for whole in batches for k in range(0, len(whole), 500)):
            read = [blocks(page or "") for page in batch.column(html_col).to_pylist()]
            texts = [" ".join(b.text for b, main in zip(page, labels) if main)
                     for page, labels in zip(read, shared.value.labels(read))]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return pages.mapInArrow(run, StructType([*pages.schema, StructField("text", StringType())]))
