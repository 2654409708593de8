"""Periodic runs against a plain search of all starts and periods, on made-up texts."""

import random
import re

import pyarrow as pa

from larder.llm.periodic_runs import find_runs, runs_of_texts


def plain_search(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            whole = words[start:start + length]
            if length >= max(6, 4 * period) and not any(whole[p:] == whole[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_texts():
    rnd = random.Random(1)
    texts = [None, "", "  ", "a", "a " * 5, "a " * 6, "\ta\n" * 7, "a b " * 3, "a b " * 4]
    for _ in range(1500):
        parts = []
        for _ in range(rnd.randint(1, 6)):
            phrase = rnd.choices("abcdeé"[:rnd.choice([2, 3, 4, 6])], k=rnd.randint(1, 7))
            parts += phrase * rnd.choice([1, 1, 2, 4, 5, 6]) + phrase[:rnd.randint(0, len(phrase))]
        texts.append(rnd.choice(["", " "]) + rnd.choice([" ", "  ", "\n"]).join(parts) + rnd.choice(["", " ", "\n "]))
    return texts


def test_all_runs_are_found_and_collapsed():
    texts = made_up_texts()
    _, runs, collapsed = runs_of_texts(pa.array(texts))
    for n, (text, left) in enumerate(zip(texts, collapsed.to_pylist())):
        assert ([tuple(r[1:]) for r in runs[runs[:, 0] == n].tolist()], left) == plain_search(text)


def test_a_very_long_repetitive_text():
    text = "start " + "x y z " * 50_000 + "end"
    counts, runs, collapsed = runs_of_texts(pa.array([text]))
    assert counts.tolist() == [150_002] and runs.tolist() == [[0, 1, 150_000, 3]]
    assert collapsed.to_pylist() == ["start x y z end"]


def test_rows_of_any_kind_stay(spark):
    rows = [(1, "go " * 6, "x"), (1, "go " * 6, "x"), (None, "a b", "y"), (2, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_runs(df).collect())
    assert found == [(0, 2, [], "a b"), (1, 6, [(0, 6, 1)], "go"), (1, 6, [(0, 6, 1)], "go"), (2, 0, [], "")]
    assert find_runs(df.limit(0)).count() == 0
