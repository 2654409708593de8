"""Corpus operators against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import (
    benchmark_leaks,
    html_text,
    jaccard_join,
    language_id,
    license_scan,
    packing,
    secret_scan,
    substring_dedup,
    toxicity,
    vector_dedup,
)
from larder.llm.suffix_array import permuted_common_prefixes, suffix_array
from larder.llm.work import components

SCHEMA = "doc_id long, text string, key string, id long"


def texts(seed: int = 3) -> list[str | None]:
    """Made-up texts with exact copies, near copies, empty ones and one very long word."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 7))) for _ in range(300)]
    out: list[str | None] = [None, "", "  \n", "One", "one two", "a" * 3000, "a" * 1500]
    for _ in range(12):
        base = rnd.choices(words, k=rnd.randint(5, 160))
        out += [" ".join(base), " ".join(base).upper(), " ".join(base)]
        for edits in (1, 3, 8):
            other = list(base)
            for _ in range(edits):
                other[rnd.randrange(len(other))] = rnd.choice(words)
            out.append(" ".join(other))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, t, "x", -n) for n, t in enumerate(texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(n: int, links) -> list[int]:
    at = list(range(n))
    for a, b in links:
        low, high = sorted((at[a], at[b]))
        at = [low if x == high else x for x in at]
    return at


def test_suffix_array_orders_all_suffixes():
    rnd = np.random.default_rng(1)
    for n, symbols in ((1, 1), (30, 1), (40, 2), (200, 3), (300, 50)):
        text = np.r_[rnd.integers(1, symbols + 1, n), 0]
        order = suffix_array(text, symbols + 1)
        assert order.tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())
        before = np.full(n + 1, -1)
        before[order[1:]] = order[:-1]
        shared = permuted_common_prefixes(text, before, 9)
        for i, j in enumerate(before):
            same = next((k for k in range(9) if max(i, j) + k > n or text[i + k] != text[j + k]), 9) if j >= 0 else 0
            assert shared[i] == same


def test_many_passages_with_one_core_are_searched_in_small_suffix_arrays(monkeypatch):
    # Made-up passages: one common middle, and few different beginnings and ends.
    rnd, length = random.Random(5), 120
    middle = bytes(rnd.choices(b"abcd", k=length - 40))
    contexts = sorted({bytes(rnd.choices(b"xy", k=3)) + b"-" * 30 + middle + b"-" * 30 + bytes(rnd.choices(b"xy", k=7)) for _ in range(300)})
    contexts = [c[rnd.randint(0, 2):] for c in contexts]
    sizes, leads = [len(c) - length + 1 for c in contexts], [c.index(middle) for c in contexts]
    seen = Counter(c[i:i + length] for c, n in zip(contexts, sizes) for i in range(n))
    read, search = [], substring_dedup.repeated_beginnings
    monkeypatch.setattr(substring_dedup, "repeated_beginnings", lambda parts, *more: read.append(sum(map(len, parts))) or search(parts, *more))
    for most in (2_000, 10**9):
        found = substring_dedup.search_shard(contexts, sizes, leads, length, most=most)
        for c, n, flags in zip(contexts, sizes, found):
            assert flags.tolist() == [seen[c[i:i + length]] > 1 for i in range(n)]
        assert max(read, default=0) <= most
        read.clear()


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(20)] + [(100, 100 + n) for n in range(1, 9)] + [(7, 7)]
    found = {r["node"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(21)} | {n: 100 for n in range(100, 109)}


def test_repeated_passages_match_brute_force(docs, empty):
    length = 100
    data = [(t or "").encode() for t in texts()]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    for row in substring_dedup.repeated_passages(docs, length=length).collect():
        d = data[row["doc_id"]]
        covered = {k for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for k in range(i, i + length)}
        assert row["n_bytes"] == len(d)
        assert {k for s in row["spans"] for k in range(s["start"], s["end"])} == covered
        assert row["kept_sha256"] == hashlib.sha256(bytes(b for k, b in enumerate(d) if k not in covered)).hexdigest()
    assert substring_dedup.repeated_passages(empty).count() == 0


def near_groups(data, width, similarity):
    """Number of shingles and smallest linked text of each text, from all pairs."""
    sets = []
    for t in data:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b])]
    return {n: (len(s), first) for n, (s, first) in enumerate(zip(sets, groups(len(sets), links)))}


@pytest.mark.parametrize("width,similarity", [(3, 0.9), (5, 0.8)])
def test_near_duplicates_match_brute_force(docs, empty, width, similarity):
    found = jaccard_join.near_duplicates(docs, width=width, similarity=str(similarity)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == near_groups(texts(), width, similarity)
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    rnd = np.random.default_rng(4)
    passage = [f"p{n}" for n in range(60)]
    data = [passage + [f"w{n}" for n in rnd.integers(0, 5000, size)] for size in rnd.integers(60, 160, 90)]
    for words in data[:40]:  # near copies, some of them just too different
        near = list(words)
        for at in rnd.integers(0, len(near), int(rnd.integers(1, 6))):
            near[at] = "changed"
        data.append(near)
    data = [" ".join(words) for words in data]
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")).collect()
    expected = near_groups(data, 5, 0.8)
    assert len({first for _, first in expected.values()}) < len(data)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected


def test_near_duplicate_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(2)
    base = rnd.normal(size=(20, 20))
    rows = [(b + rnd.normal(size=20) * s).tolist() for b in base for s in (0, 0, 0.05, 0.15, 0.3)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [1.0, 2.0]]
    data = [(n, v, n % 2) for n, v in enumerate(rows + odd)] + [(500, rows[0], None)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"))
    x = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if a % 2 == b % 2 and x[a] @ x[b] >= 0.98]
    expected = groups(len(data) - 1, links)
    for r in found.collect():
        n = r["vec_id"]
        assert (r["n_links"], r["component_id"]) == (sum(n in link for link in links), expected[n] if n < 500 else n)


def test_secrets_and_their_redaction(spark):
    # All credentials are made up for this test.
    key = "AKIA" + "Q7" * 9
    data = [(1, f"é password = 'hunter2hunter2' and {key}."), (2, "token: abc"), (3, None), (4, ""),
            (5, "x" + "0123456789abcdef" * 2), (1, "nothing"), (None, 'API_KEY="0123456789abcdef01234567"')]
    found = secret_scan.redact(secret_scan.find_secrets(spark.createDataFrame(data, "doc_id long, text string")))
    got = sorted((str(r["doc_id"]), r["text"] or "", [s["kind"] for s in r["secrets"]]) for r in found.collect())
    assert got == sorted([("1", "é [secret]' and [secret].", ["assign", "access"]), ("2", "token: abc", []), ("3", "", []),
                          ("4", "", []), ("5", "x[secret]", ["hex"]), ("1", "nothing", []),
                          ("None", '[secret]"', ["assign", "hex"])])


def test_license_places_and_labels(spark):
    data = [(1, "Released under the MIT License. Again: under the MIT license!"), (2, "Licensed under CC BY-NC 4.0."),
            (3, "This work is licensed under the GNU General Public License, version 3."), (4, None), (5, "the mit"), (5, "")]
    rows = license_scan.find_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["places"], r["labels"]) for r in rows}
    assert got[1] == (10, [1, 6], ["mit"]) and got[2] == (7, [2], ["cc-by-nc"])
    assert got[3] == (12, [], ["gpl-3"]) and got[4] == (0, [], []) and len(rows) == 6


def test_leaks_with_changed_numbers(spark):
    item = "How far does a train go in 3 hours if it runs 80 km each hour and then 80 km more"
    bench = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    data = [(1, f"Intro text. {item}. More."), (2, item.replace("80", "95")), (3, item.replace("80", "95", 1)),
            (4, "Quite another question about trains"), (5, None), (6, "")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(data, "doc_id long, text string"), bench).collect()
    got = {r["doc_id"]: [(x["item_id"], x["exact"]) for x in r["leaks"]] for r in found}
    assert got == {1: [(7, True)], 2: [(7, False)], 3: [], 4: [], 5: [], 6: []}


def test_leaks_in_any_case(spark):
    item = "Does the baker Éva Szűcs sell 12 rolls to Tom Müller before the café in Übersee opens at 9 or does Tom go home"
    loud = "WHAT IS THE NAME OF THE LARGEST RIVER IN EUROPE"
    bench = spark.createDataFrame([(7, item), (8, loud)], "item_id long, text string")
    data = [(1, f"INTRO TEXT. {item.upper()}. MORE."), (2, item.lower()), (3, item.title()), (4, item.upper().replace("12", "15")),
            (5, "THESE ARE QUITE DIFFERENT WORDS THAT ONLY HAPPEN TO STAND IN CAPITALS"), (6, item.replace("Tom", "Ödön")), (7, loud.lower())]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(data, "doc_id long, text string"), bench).collect()
    got = {r["doc_id"]: [(x["item_id"], x["exact"]) for x in r["leaks"]] for r in found}
    assert got == {1: [(7, True)], 2: [(7, True)], 3: [(7, True)], 4: [(7, False)], 5: [], 6: [(7, False)], 7: [(8, True)]}


def test_leaks_behind_changed_variants(spark):
    item = "How far does a train go in 3 hours if it runs 80 km each hour and then 80 km more " \
           "when the driver has been told to be slow near each station and quick in the open fields"
    mixed = item.replace("80", "95", 1)
    longer = item.replace("it runs", "it always runs")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    data = [(1, f"{mixed}. {item}"), (2, f"{mixed}. {mixed}. {item.replace('80', '95')}"), (3, f"{mixed}. {mixed}"),
            (4, f"{mixed}. {longer}"), (5, f"{item.replace('80', '95')}. {item}")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(data, "doc_id long, text string"), bench).collect()
    got = {r["doc_id"]: [(x["item_id"], x["exact"]) for x in r["leaks"]] for r in found}
    assert got == {1: [(7, True)], 2: [(7, False)], 3: [], 4: [(7, True)], 5: [(7, True)]}


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=64).toPandas()
    laid = pieces.sort_values(["sequence_id", "offset"])
    assert (laid["sequence_id"] * 64 + laid["offset"]).tolist() == [0, *np.cumsum(laid["length"])[:-1]]
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        expected = [*tokenizer.encode(texts()[doc] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == expected
    assert packing.pack(empty, path).count() == 0


def test_cutting_a_range_copies_no_tokens_and_forgets_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packing.word_tokens(file.read())
    counts = [5000, 1, 300_000, 7, 4000]
    batch = pa.RecordBatch.from_arrays([
        pa.array([0, 0, 0, 2, 2]), pa.array([4, None, 6, 7, 7]), pa.array(counts),
        pa.array([np.full(n, k, "<u4").tobytes() for k, n in enumerate(counts)], pa.binary())], names=["part", "id", "n", "ids"])
    run, _ = packing._cut(64, {0: 0, 2: 305_001})
    held = pa.total_allocated_bytes()
    found = list(run(iter([batch.slice(0, 2), batch.slice(2, 2), batch.slice(4)])))
    assert pa.total_allocated_bytes() - held < 4 * sum(counts) / 2
    assert max(map(len, found)) <= packing.PIECES and packing.word_tokens.cache_info().currsize == 0

    rows = pa.Table.from_batches(found).to_pylist()
    place, at = 0, {}
    for row in rows:
        assert row["sequence_id"] * 64 + row["offset"] == place and len(row["ids"]) == 4 * row["length"] > 0
        place += row["length"]
    tokens = np.frombuffer(b"".join(row["ids"] for row in rows), "<u4")
    assert tokens.tolist() == np.repeat(range(5), counts).tolist()
    starts = [row["start"] for row in rows]
    assert starts.count(0) == 5 and sorted({row["doc_tokens"] for row in rows}) == sorted(counts)


def test_tokens_equal_those_of_whole_texts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    encoder = tokens.encoder
    odd = ["", None, "Don't stop.Now, 'tis done!! ok.'s", "STOP the É.É, A.B a...b x?!y", " \u0301a. \u0301 \u0391\u03a3 <|endoftext|>\x1cb\x85c", "one\vtwo\fthree:\n4",
           "\u00c9lan d'\u00e9t\u00e9$$$ \u00c0\u00aa\u00b5\u00ba\u00df(\u00ff) \u0130. \u0130$ \u212a\u212b\u1e9e# J\u030c-e\u0301*", *texts()]
    whole = [[*encoder.encode(text or "", add_special_tokens=False).ids, 1] for text in odd]
    for limit in (packing.KNOWN_WORDS, 0, 0):  # the second and third time, words are forgotten between the calls
        monkeypatch.setattr(packing, "KNOWN_WORDS", limit)
        ids, counts = tokens.ids(pa.array(odd), 1)
        assert counts.tolist() == [len(w) for w in whole]
        assert ids.tolist() == [i for w in whole for i in w]


def test_accented_words_go_straight_to_the_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    text = "\u00c9lan \u00e9t\u00e9 na\u00efve Stra\u00dfe plain"
    whole = tokens.encoder.encode(text, add_special_tokens=False).ids
    tokens.encoder = SimpleNamespace(model=tokens.encoder.model)  # splits and normalizes nothing
    assert tokens.ids(pa.array([text]), 1)[0].tolist() == [*whole, 1]


def test_hilbert_places_are_neighbours():
    grid = np.array([(a, b) for a in range(16) for b in range(16)])
    order = grid[np.argsort(packing.hilbert(grid, bits=4))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_toxicity_generalises_to_misspellings():
    # Insults are made-up words.
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abdeilmnorst", k=5))
    clean = [" ".join(word() for _ in range(40)) for _ in range(300)]
    toxic = [t + " " + rnd.choice(["grobzak", "grobzaks", "quixfump", "quixfumps"]) for t in clean[:150]]
    model = toxicity.train(clean[150:] + toxic, [0] * 150 + [1] * 150)
    unseen = [" ".join(word() for _ in range(40)) for _ in range(50)]
    scores = model.scores(pa.array([*unseen, *(t + " grobzakk" for t in unseen), None, ""], pa.string()))
    assert np.mean(scores[:50] < 0.5) > 0.8 and np.mean(scores[50:100] >= 0.5) > 0.8
    assert ((0 <= scores) & (scores <= 1)).all()


def test_long_harmless_texts_are_not_toxic():
    # Insults are made-up words; a few harmless texts are labelled toxic by mistake.
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abdeilmnorst", k=5)) for _ in range(500)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    model = toxicity.train([text(400) for _ in range(320)] + [text(400) + " grobzak" for _ in range(150)], [0] * 300 + [1] * 170)
    scores = model.scores(pa.array([text(n) for n in (400, 4_000, 40_000, 100_000)] + [text(n) + " grobzak" for n in (400, 4_000)]))
    assert (scores[:4] < 0.3).all() and (scores[4:] >= 0.5).all()


def test_language_of_whole_texts(docs, empty):
    model = language_id.train({"a": "the cat sat on the mat and the hat " * 5, "b": "der hund und die katze sind im haus " * 5})
    assert model.predict(["The mat, the cat!", "DIE KATZE UND DER HUND", None, "12 !?", ""])[0] == ["a", "b", "und", "und", "und"]
    assert language_id.identify(docs, model).count() == docs.count()
    assert language_id.identify(empty, language_id.fit(empty.withColumn("lang", F.lit("a")))).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home {0}</a></ul></nav>"
            "<article><h1>Title {0}</h1><p>Some <b>bold</b>&amp;plain\n text {0}.<p>Second{0}</article><footer>&copy; site</footer></body>")
    pages = [(n, page.format(n), "old") for n in range(40)] + [(98, None, "old"), (99, "", "old")]
    df = spark.createDataFrame(pages, "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(df, html_text.fit(df)).collect()}
    assert found == {n: f"Title {n} Some bold&plain text {n}. Second{n}" for n in range(40)} | {98: "", 99: ""}


def test_near_duplicates_and_leaks_of_short_texts(spark):
    # Fewer words in all than a window holds, and a short text behind one that is searched alone.
    for rows in ([(1, "two words")], [(1, "word " * 120_000), (2, "two words"), (3, "two  words")]):
        df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        for width in (3, 5):
            found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(df, width=width).collect()}
            assert found == {n: 2 if n == 3 else n for n, _ in rows}
        items = spark.createDataFrame([(1, "two words"), (2, "one")], "item_id long, text string")
        assert {r["doc_id"]: len(r["leaks"]) for r in benchmark_leaks.find_leaks(df, items).collect()} == {
            n: int("two" in text) for n, text in rows}
