"""Token groups and counts of two vocabularies against a plain walk over all texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from playframe.llm.alignment import align_documents, corresponding_tokens, token_groups

SCHEMA = "doc_id long, text string, run string, n_a string"


def made_up_texts() -> list[tuple]:
    """Invented texts with accents, symbols, odd spaces, special-token strings, and a very long one."""
    rnd = random.Random(12)
    words = ["river", "Straße", "été", "12,5", "ноябрь", "🙂", "re-use", "\n", "  ", "<s>", "<|endoftext|>", "▁", "don't", "\x00"]
    texts = [None, "", " ", "▁", "a", "\r\n\r\n", " ".join(rnd.choices(words[:4], k=120_000))]
    texts += [rnd.choice([" ", ""]).join(rnd.choices(words, k=rnd.randint(1, 40))) for _ in range(200)]
    return [(k if k % 50 else None, t, "x", None) for k, t in enumerate(texts + texts[7:12])]


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Both sides' ids between the places where tokens of both end."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    if not hasattr(plain_groups, "models"):
        first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        first.encode_special_tokens = True
        second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        plain_groups.models = first, second
    first, second = plain_groups.models
    if not text:
        return []
    encoded, pieces = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    spelled = [second.id_to_piece(k) for k in pieces]
    spelled = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(pieces, spelled)]
    if b"".join(spelled) != b" " + text.encode() or ByteLevel().decode(encoded.tokens) != " " + text:
        return []
    # Every printable character of a byte-level token stands for one byte.
    ends, at = {}, 0
    for k, token in zip(encoded.ids, encoded.tokens):
        at += len(token)
        ends[at] = [k], []
    at = 0
    for k, piece in zip(pieces, spelled):
        at += len(piece)
        ends.setdefault(at, ([], []))[1].append(k)
    groups, own = [], ([], [])
    for at in sorted(ends):
        own[0].extend(ends[at][0])
        own[1].extend(ends[at][1])
        if ends[at][0] and ends[at][1]:
            groups.append(own)
            own = [], []
    return groups


@pytest.fixture(scope="module")
def groups() -> list[tuple]:
    return [(key, plain_groups(text)) for key, text, *_ in made_up_texts()]


def test_documents_match_a_plain_walk(spark, groups):
    frame = spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)
    links = Counter((a[-1], b[-1]) for _, own in groups for a, b in own)
    most = {}
    for (_, b), n in links.items():
        most[b] = max(n, most.get(b, 0))
    want = Counter()
    for key, own in groups:
        pairs = [(a[-1], b[-1]) for a, b in own]
        line = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        want[key, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
             sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs),
             hashlib.sha256(line.encode()).hexdigest() if own else ""] += 1
    for sizes in ({}, {"run_bytes": 500, "split_bytes": 2000}):
        assert Counter(map(tuple, align_documents(frame, **sizes).collect())) == want
    found = {(r["first_id"], r["second_id"]): (r["links"], r["best"]) for r in corresponding_tokens(frame).collect()}
    assert found == {pair: (n, n == most[pair[1]]) for pair, n in links.items()}


def test_groups_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "re-use"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["groups"] for r in token_groups(frame).collect()}
    assert found[2] == "" and found[1] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in plain_groups("re-use"))
    none = spark.createDataFrame([], SCHEMA)
    assert align_documents(none).count() == 0 and corresponding_tokens(none).count() == 0
