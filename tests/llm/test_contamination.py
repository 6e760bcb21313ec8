"""Benchmark words in documents against a plain comparison of all windows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playframe.llm.contamination import find_benchmark_text, remove_benchmark_text

SCHEMA = "doc_id long, text string, row string, items string, n_chars int"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def made_up_rows() -> tuple[list[tuple], list[tuple]]:
    """Invented documents and benchmark items that share passages; one document is very long."""
    rnd = random.Random(13)
    words = ["".join(rnd.choices("abcé9", k=rnd.randint(1, 3))) for _ in range(60)]
    items = [(f"q{k}", " ".join(rnd.choices(words, k=rnd.choice([0, 1, 3, 9, 10, 11, 30])))) for k in range(40)]
    items += [("q3", items[5][1]), ("q7", None), (None, "two lone words"), ("q41", "?! --"), ("q9", items[9][1])]
    texts = [None, "", "...", items[0][1], "Two, LONE\n words!", " ".join(rnd.choices(words, k=250_000))]
    for k in range(150):
        passage = (items[rnd.randrange(40)][1] or "").upper().replace("É", "é").replace(" ", rnd.choice([" ", ", ", "\n"]))
        texts.append(" ".join(rnd.choices(words, k=rnd.randint(0, 40))) + f" «{passage}» " + " ".join(rnd.choices(words, k=3)))
    return [(k if k % 40 else None, t, "x", None, 1) for k, t in enumerate(texts)], items


def lowered(text: str | None) -> list[re.Match]:
    return list(WORD.finditer(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())))


@pytest.fixture(scope="module")
def tables(spark):
    docs, items = made_up_rows()
    return spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id string, text string")


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    docs, items = made_up_rows()
    windows = {}
    for item, text in items:
        words = [m[0] for m in lowered(text)]
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    out = []
    for key, text, *_ in docs:
        words = lowered(text)
        plain, hit, found = [m[0] for m in words], [False] * len(words), set()
        for size in {len(w) for w in windows}:
            for k in range(len(plain) - size + 1):
                if (own := windows.get(tuple(plain[k:k + size]))) is not None:
                    hit[k:k + size] = [True] * size
                    found |= own
        spans = []
        for k in range(len(words)):
            if hit[k] and k and hit[k - 1]:
                spans[-1] = spans[-1][0], words[k].end()
            elif hit[k]:
                spans.append(words[k].span())
        out.append((key, text, len(words), sum(hit), tuple((a << 32) + b for a, b in spans), tuple(sorted(found - {None}))))
    return out


@pytest.mark.parametrize("most", [1_000_000, 150])
def test_found_text_matches_plain_windows(tables, expected, most):
    found = find_benchmark_text(*tables, most=most).collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3]), tuple(r[4])) for r in found) == Counter((k, *rest) for k, _, *rest in expected)


def test_removed_text_leaves_the_rest_as_written(tables, expected):
    want = Counter()
    for key, text, _, _, spans, _ in expected:
        data, at, kept = (text or "").encode(), 0, b""
        for span in spans:
            kept, at = kept + data[at:span >> 32], span & 0xFFFFFFFF
        want[key, None if text is None else (kept + data[at:]).decode()] += 1
    cleaned = remove_benchmark_text(*tables)
    assert cleaned.columns == tables[0].columns
    assert Counter((r["doc_id"], r["text"]) for r in cleaned.collect()) == want
    whole = remove_benchmark_text(*tables, whole_documents=True).collect()
    assert Counter((r["doc_id"], r["text"]) for r in whole) == Counter((k, t) for k, t, _, _, spans, _ in expected if not spans)


def test_empty_tables(tables):
    docs, items = tables
    assert find_benchmark_text(docs.limit(0), items).count() == 0
    clean = find_benchmark_text(docs, items.limit(0))
    assert clean.count() == docs.count() and clean.agg(F.max("n_hit")).first()[0] == 0
