"""The text operators against plain versions, on small made-up rows with odd cases."""

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playframe.llm.components import components
from playframe.llm.importance import draw_by_importance, kth_highest
from playframe.llm.metric_tree import highest_products
from playframe.llm.packing import pack_documents
from playframe.llm.quality import judge_quality
from playframe.llm.recompression import remove_repeated_passages
from playframe.llm.similar import link_similar_texts
from playframe.llm.suffixes import multikey_order, remove_repeated_strings
from playframe.llm.tokens import chunk_encoder, decode_tokens, encode_texts, rank_encoder
from playframe.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, removed string, row string"


def made_up_texts(seed: int = 3) -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, periodic text, nulls and blanks."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rnd.choices(words, k=45))
    texts = [None, "", " \n\t ", "one", "a b c", passage, f"  {passage}\n", "be " * 90, "ab" * 200, "🙂é " * 60]
    for k in range(60):
        text = " ".join(rnd.choices(words, k=rnd.choice([5, 30, 120, 400])))
        texts.append(f"{text}\n{passage} {text[:50]}" if k % 4 == 0 else text)
        if k % 5 == 0:
            texts += [text, text.replace(text.split()[2], "other", 1)]
    rows = [(k * 7 % 1009, t, None if k % 9 == 0 else "en", "s", "x", None) for k, t in enumerate(texts)]
    return rows + [(None, passage, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeats(units_of, window: int) -> dict:
    """Plain removal of every unit under a window that also starts earlier."""
    seen, out = set(), {}
    for key, text, *_ in sorted((r for r in made_up_texts() if r[0] is not None), key=lambda r: r[0]):
        units = units_of((text or "").encode())
        gone = [False] * len(units)
        for k in range(len(units) - window + 1):
            part = tuple(units[k:k + window])
            if part in seen:
                gone[k:k + window] = [True] * window
            seen.add(part)
        out[key] = [u for u, g in zip(units, gone) if not g], len(units), sum(gone)
    return out


def test_repeated_passages_match_plain_removal(docs, none):
    found = {r["row"]["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    for key, (kept, units, removed) in without_repeats(bytes.split, 20).items():
        assert (found[key]["kept"].encode(), found[key]["units"], found[key]["removed"]) == (b" ".join(kept), units, removed)
    assert found[None]["removed"] == 0 and found[None]["units"] == 45
    assert remove_repeated_passages(none).count() == 0


def test_texts_keep_their_layout_without_repeated_passages(spark):
    passage = "\n".join(f"line {k}" for k in range(12))
    texts = [f"Title\n\n  {passage}\n", f"An é\tindented\n    start {passage} and\n\nend ", passage, None, " a\n\n b "]
    rows = [(k, t, len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert found == {0: texts[0], 1: "An é\tindented\n    start and\n\nend ", 2: "", 3: None, 4: texts[4]}


def test_near_duplicates_under_one_id_are_judged_by_row(spark):
    rnd = random.Random(14)  # invented words
    texts = [" ".join(f"w{rnd.randrange(500)}" for _ in range(60)) for _ in range(3)]
    rows = [(1, texts[0], 5), (1, texts[0], 6), (1, texts[1], 7), (2, f"{texts[1]} end", 8), (2, texts[2], 9), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int").coalesce(1)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["number"] for r in kept.collect()) == [0, 5, 7, 9]
    cut = corpus_pipeline.drop_repeated_passages(spark, kept, "")  # without the column n_chars
    assert cut.count() == 4


def test_both_libraries_give_the_same_tokens(spark):
    rnd = random.Random(15)
    texts = ["".join(rnd.choices(" \n\t\x1c\u00a0\u3000ab'sé1.,🙂", k=rnd.randint(0, 25))) for _ in range(2000)]
    texts += ["a <|endoftext|> b", " " * 60_000 + "x", "\n" * 3 + "y" * 70_000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert rank_encoder(path).encode(texts) == chunk_encoder(path).encode(texts)


def test_repeated_strings_match_plain_removal(docs, none):
    found = {r["row"]["doc_id"]: r for r in remove_repeated_strings(docs).collect()}
    for key, (kept, units, removed) in without_repeats(list, 100).items():
        assert (bytes(found[key]["kept"]), found[key]["units"], found[key]["removed"]) == (bytes(kept), units, removed)
    assert remove_repeated_strings(none).count() == 0


def test_frequent_suffixes_are_compared_across_ranges(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=130))
    copies = spark.createDataFrame([(k, text) for k in range(400)], "doc_id long, text string").repartition(40)
    removed = {r["doc_id"]: r["removed"] for r in remove_repeated_strings(copies).select("row.doc_id", "removed").collect()}
    assert removed == {k: 130 * (k > 0) for k in range(400)}


def test_multikey_order_sorts_by_all_columns():
    columns = [np.random.default_rng(k).integers(0, 4, 500) for k in range(4)]
    assert (np.stack(columns)[:, multikey_order(columns)] == np.stack(columns)[:, np.lexsort(columns[::-1])]).all()


def test_similar_texts_match_all_pairs(docs, none):
    sets = {}
    for key, text, *_ in made_up_texts():
        words = (text or "").split()
        if words and key is not None:
            sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    links = {a: {b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    root = {a: a for a in sets}
    for _ in sets:
        root = {a: min([root[a], *(root[b] for b in links[a])]) for a in sets}
    found = link_similar_texts(docs).collect()
    assert len(found) == len(made_up_texts())
    for r in found:
        assert (r["class_id"], r["n_links"]) == (root.get(r["doc_id"], r["doc_id"]), len(links.get(r["doc_id"], ())))
    assert link_similar_texts(none).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["root"] for r in components(links).collect()} == {0}


def test_tokens_round_trip_and_offsets(docs, none):
    texts = {r[0]: r[1] or "" for r in made_up_texts()}
    rows = decode_tokens(encode_texts(docs, offsets=True)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()
        assert len(r["token_chars"]) == len(r["token_ids"]) and r["token_chars"] == sorted(r["token_chars"])
    assert encode_texts(none).count() == 0


def test_tokens_equal_the_library_on_odd_white_space(spark):
    from tokenizers import Tokenizer

    rnd = random.Random(5)
    texts = ["".join(rnd.choices(" \n\t\x1c 　ab'sé1.,🙂", k=rnd.randint(0, 25))) for _ in range(2000)]
    texts.append("a <|endoftext|> b")
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r["token_ids"] == model.encode(texts[r["doc_id"]], add_special_tokens=False).ids for r in rows)


def test_packing_keeps_every_id_and_leaves_no_gap(docs, none):
    ids = {r["doc_id"]: r["token_ids"] + [1] for r in encode_texts(docs).collect()}
    pieces = pack_documents(docs, length=64).collect()
    for key, want in ids.items():
        mine = sorted((p for p in pieces if p["doc_id"] == key), key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist() == want
    taken = sorted((p["sequence_id"] * 64 + p["offset"], p["length"]) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(taken, taken[1:])) and taken[0][0] == 0
    assert pack_documents(none).count() == 0


def test_highest_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (700, 6))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = highest_products(frame, F.col("vec_id") % 50 == 0, k=5).collect()
    want = set()
    for q in range(0, 700, 50):
        scores = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == want
    assert highest_products(frame.limit(0), F.lit(True)).count() == 0


def test_quality_statistics_and_outliers(spark, none):
    rnd = random.Random(4)
    rows = [(k, " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(80)), "en", "s") for k in range(200)]
    rows += [(500, " ".join("#*$%" + str(k) for k in range(90)), "en", "s"), (501, None, None, None), (502, "x y\nx y\n", "en", "s")]
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[k]["kept"] for k in range(200)) and not found[500]["kept"] and not found[500]["base_failed"]
    assert found[501]["base_failed"] and found[502]["n_dup_lines"] == 1 and found[500]["n_symbols"] == 360
    assert judge_quality(none).count() == 0


def test_quality_rules_agree_with_labels(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs).where("NOT base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    assert all(r["kept"] for r in judged if r["quality"] == 1)
    assert np.mean([r["kept"] for r in judged if r["quality"] == 0]) < 0.1


def test_importance_prefers_the_target(spark, docs):
    rnd = random.Random(6)
    rows = [(k, " ".join(rnd.choices(["sun", "moon", "sea"] if k % 4 else ["@@", "##", "!!"], k=60))) for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = draw_by_importance(frame, frame.where("doc_id % 4 = 1")).select("row.doc_id", "selected").collect()
    assert {r["doc_id"] for r in drawn if r["selected"]} == {k for k in range(200) if k % 4}
    assert draw_by_importance(docs, docs.limit(0)).where("selected").count() == docs.count()


def test_kth_highest_with_ties(spark):
    frame = spark.range(5000).select((F.col("id") % 100).cast("double").alias("x"))
    assert [kth_highest(frame, "x", k) for k in (1, 50, 51, 5000)] == [99.0, 99.0, 98.0, 0.0]


def test_toxicity_on_held_out_texts(spark, docs):
    rnd = random.Random(8)  # invented insults in invented prose
    word = lambda: "".join(rnd.choices(["la", "ne", "to", "ri", "sa"], k=rnd.randint(1, 4)))
    rows = []
    for k in range(400):
        words = [word() for _ in range(40)]
        if k % 4 == 0:
            words[rnd.randrange(40)] = rnd.choice(["grumblod", "vuxkip"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    rows += [(1000, "la ne vuxxkip to", 1), (1001, "sa g.r.u.m.b.l.o.d la", 1), (1002, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.where("doc_id < 300").select("doc_id", "toxic")
    scored = score_toxicity(frame, labels).select("row.doc_id", "row.toxic", "score").where("doc_id >= 300").collect()
    right = [(r["score"] >= 0.3) == bool(r["toxic"]) for r in scored]
    assert np.mean(right) >= 0.97 and all(0 <= r["score"] <= 1 for r in scored)
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_digest_of_kept_words(spark, docs):
    kept = remove_repeated_passages(docs).select("kept", F.sha2("kept", 256).alias("digest")).first()
    assert kept["digest"] == hashlib.sha256(kept["kept"].encode()).hexdigest()
