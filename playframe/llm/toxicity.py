"""Toxicity scores from a support vector machine on a gapped-subsequence string kernel.

The kernel of two words counts the letter triples they share in order, with at
most two other letters between, each gap weighing less; triples that open a word
count once more.  An insult therefore stays near its plain form when letters are
inserted.  Punctuation and digits
inside a word are passed over, and letters standing alone are read together.

Labels belong to whole texts, insults to single words.  Training picks in each
toxic text the word that speaks most for the label, fits the machine against
words of clean texts, and picks again with the machine's own scores.  Nyström
landmarks make the kernel finite: the fitted machine is a weighted sum over
landmarks, which collapses into one weight for each letter triple.  A text's
score is that of its most toxic word, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.buffers import Words, mix, row_schema, text_ranges

TRAINING_TEXTS = 1500
LANDMARKS = 400
CLEAN_WORDS = 12_000
ROUNDS = 5
THRESHOLD = 0.3
_DECAY = 0.8
_OPENING = 1.5
_BITS = 16
_GAPS = [(i, j, _DECAY ** (j - 2)) for j in range(2, 5) for i in range(1, j)]

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Letters:
    """The letters of a block of texts in lower case, with the word and text each belongs to."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        words = Words(data, bounds)
        low = _LOWER[data]
        accented = np.zeros(len(data), dtype=bool)
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        low[accented] += 32
        word = np.repeat(np.arange(len(words)), words.end - words.start)
        sizes = words.end - words.start
        at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + words.start[word]
        kept = _LETTER[data[at]]
        at, word = at[kept], word[kept]
        count = np.bincount(word, minlength=len(words))
        single = count == 1
        joins = np.zeros(len(words), dtype=bool)
        joins[1:] = single[1:] & single[:-1] & (words.text[1:] == words.text[:-1])
        group = np.cumsum(~joins) - 1
        self.letters = low[at].astype(np.uint32)
        self.word = group[word] if len(word) else word
        self.opens = np.diff(self.word, prepend=-1) != 0
        self.text = words.text[np.flatnonzero(~joins)] if len(words) else words.text

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each pattern of gaps, anywhere and at the start of words: the words, the triples in them (hashed) and their weight."""
        for i, j, weight in _GAPS:
            n = max(0, len(self.letters) - j)
            same = self.word[:n] == self.word[j:]
            a, b, c = self.letters[:n][same], self.letters[i:n + i][same], self.letters[j:][same]
            spelled = a * np.uint32(65536) + b * np.uint32(256) + c
            word = self.word[:n][same]
            yield word, spelled * np.uint32(2654435769) >> np.uint32(32 - _BITS), weight
            opens = self.opens[:n][same]
            marked = spelled[opens] + np.uint32(1 << 24)
            yield word[opens], marked * np.uint32(2654435769) >> np.uint32(32 - _BITS), weight * _OPENING

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The machine's value of each word: the kernel with all landmarks, for words of equal length."""
        total, norm = np.zeros(len(self.text)), np.zeros(len(self.text))
        for word, triple, weight in self.triples():
            total += np.bincount(word, weights[triple], len(total)) * weight
            norm += np.bincount(word, minlength=len(total)) * weight ** 2
        return total / np.sqrt(np.maximum(norm, 1))


class Machine(NamedTuple):
    """A fitted scorer: a weight for each triple, then slope and intercept of the probability."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        letters = Letters(data, bounds)
        most = np.full(len(bounds) - 1, -1.0)
        np.maximum.at(most, letters.text, letters.scores(self.weights))
        return 1 / (1 + np.exp(-np.clip(self.slope * most + self.intercept, -30, 30)))


class _Dense:
    """Selected words as rows of triple weights, of length one."""

    def __init__(self, letters: Letters, words: np.ndarray):
        place = np.full(len(letters.text), -1)
        place[words] = np.arange(len(words))
        parts = []
        for word, triple, weight in letters.triples():
            mine = place[word] >= 0
            parts.append((place[word[mine]], triple[mine], np.full(mine.sum(), weight)))
        self.row, self.triple, self.weight = (np.concatenate(x) for x in zip(*parts))
        norm = np.sqrt(np.maximum(np.bincount(self.row, self.weight ** 2, len(words)), 1))
        self.weight = self.weight / norm[self.row]
        self.count = len(words)

    def products(self, others: _Dense) -> np.ndarray:
        """The kernel of each of these words with each of the others; only triples that the others hold are laid out."""
        held, own = np.unique(others.triple, return_inverse=True)
        place = np.full(1 << _BITS, len(held))
        place[held] = np.arange(len(held))
        table = np.zeros((others.count, len(held) + 1), dtype=np.float32)
        np.add.at(table, (others.row, own), others.weight)
        triple = place[self.triple]
        return np.stack([np.bincount(self.row, self.weight * column[triple], self.count) for column in table], 1)

    def spread(self, factors: np.ndarray) -> np.ndarray:
        """The sum of all rows, each by its factor, as one weight for each triple."""
        return np.bincount(self.triple, self.weight * factors[self.row], 1 << _BITS)


def _support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear machine with squared hinge loss and balanced classes, by Newton steps."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ beta) < 1
        part = x[active] * share[active, None]
        new = np.linalg.solve(part.T @ x[active] + penalty * np.eye(len(beta)), part.T @ y[active])
        if np.allclose(new, beta, atol=1e-7):
            break
        beta = new
    return beta


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities, a little shrunk."""
    z = np.stack([x, np.ones(len(x))], axis=1)
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + 1e-3 * np.eye(2),
                               z.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def _first_evidence(letters: Letters, inside: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """How much more often the most telling part of each word stands in toxic texts than in clean ones.

    Parts are four letters anywhere, and the first six; `inside` and `outside`
    count the toxic and the clean texts that hold each word.
    """
    evidence = np.full(len(inside), -9.0)
    for length, opening in ((4, False), (6, True)):
        n = max(0, len(letters.letters) - length + 1)
        whole = letters.word[:n] == letters.word[length - 1:]
        if opening:
            whole &= letters.opens[:n]
        spelled = sum(letters.letters[k:n + k].astype(np.uint64) << np.uint64(8 * k) for k in range(length))[whole]
        word, (part, place) = letters.word[:n][whole], np.unique(spelled, return_inverse=True)
        bad = np.bincount(place, inside[word], len(part))
        clean = np.bincount(place, outside[word], len(part))
        np.maximum.at(evidence, word, np.where(bad >= 2, np.log((bad + 0.1) / (clean + 0.5)), -9.0)[place])
    return evidence


class Lexicon:
    """The distinct words of labelled texts, and which text holds which."""

    def __init__(self, texts: pa.ChunkedArray):
        known: dict[bytes, int] = {}
        held = []
        for text in texts:
            own = {known.setdefault(w, len(known)) for w in text.as_py().encode().split()}
            held.append(np.fromiter(own, dtype=np.int32, count=len(own)))
        self.text = np.repeat(np.arange(len(texts)), [len(x) for x in held])
        self.word = np.concatenate(held)
        data = np.frombuffer(b"".join(known), dtype=np.uint8)
        self.letters = Letters(data, np.cumsum([0, *map(len, known)]))  # one word is one text here
        self.size = len(known)

    def most(self, value: np.ndarray, count: int) -> np.ndarray:
        """The highest value among each text's words."""
        most = np.full(count, -1.0)
        np.maximum.at(most, self.text, value[self.word])
        return most

    def witnesses(self, value: np.ndarray, texts: np.ndarray, least: float) -> np.ndarray:
        """The word of highest value in each of the given texts, if above `least`."""
        mine = texts[self.text]
        text, word = self.text[mine], self.word[mine]
        order = np.lexsort((word, -value[word], text))
        best = word[order][np.diff(text[order], prepend=-1) != 0]
        return np.unique(best[value[best] > least])


def fit_machine(texts: pa.ChunkedArray, toxic: np.ndarray) -> Machine | None:
    """Fit on labelled texts; None where one of the two labels is missing.

    A third of the texts only sets the probabilities, so that words which
    training never saw count in them.
    """
    toxic = np.asarray(toxic, dtype=bool)
    learned = np.arange(len(toxic)) % 3 != 0
    if not (toxic & learned).any() or toxic.all():
        return None
    lexicon = Lexicon(texts)
    letters, size = lexicon.letters, lexicon.size
    inside = np.bincount(lexicon.word[(toxic & learned)[lexicon.text]], minlength=size)
    outside = np.bincount(lexicon.word[(~toxic & learned)[lexicon.text]], minlength=size)
    value, weights = _first_evidence(letters, inside, outside), np.zeros(1 << _BITS)
    clean = np.flatnonzero(outside * 5 > inside)
    spread = clean[np.argsort(mix(clean.astype(np.uint64)), kind="stable")[:CLEAN_WORDS // 2]]
    for _ in range(ROUNDS):
        value[clean] -= 100
        top = lexicon.witnesses(value, toxic & learned, 0.0)
        value[clean] += 100
        hard = clean[np.argsort(-value[clean], kind="stable")[:CLEAN_WORDS // 2]]
        spread = np.union1d(spread, hard)  # what was hard once stays among the examples
        if not len(top) or not len(clean):
            break
        chosen = np.concatenate([top, spread])
        label = np.where(np.arange(len(chosen)) < len(top), 1.0, -1.0)
        often = top[np.argsort(-inside[top], kind="stable")]
        marks = np.concatenate([often[:LANDMARKS // 2], hard[:LANDMARKS // 4], spread[::len(spread) // (LANDMARKS // 4) + 1]])
        landmarks = _Dense(letters, marks)
        values, vectors = np.linalg.eigh(landmarks.products(landmarks))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        features = _Dense(letters, chosen).products(landmarks) @ root
        beta = _support_vectors(np.concatenate([features, np.ones((len(features), 1))], axis=1), label)
        weights = landmarks.spread(root @ beta[:-1])
        value = letters.scores(weights) + beta[-1]
    rest = ~learned if toxic[~learned].any() and not toxic[~learned].all() else np.ones(len(toxic), dtype=bool)
    most = lexicon.most(letters.scores(weights), len(texts))
    return Machine(weights, *_logistic(most[rest], toxic[rest]))


def training_texts(docs: DataFrame, labels: DataFrame, limit: int, key: str, text: str, label: str) -> tuple:
    """Up to `limit` texts of either label, in the order of a hash of their keys."""
    drawn = None
    for value in (0, 1):
        some = (labels.where(F.col(label) == value).select(F.col(key).alias("id"), F.lit(value).alias("label"))
                .orderBy(F.xxhash64("id"), "id").limit(limit))
        drawn = some if drawn is None else drawn.union(some)
    rows = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(drawn), "id").where("text IS NOT NULL").orderBy("id").select("text", "label").toArrow())
    return rows.column("text"), rows.column("label").to_numpy()


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", limit: int = TRAINING_TEXTS) -> DataFrame:
    """The rows of `docs` as the struct `row`, with `score`, the probability that the text is toxic.

    The machine learns from up to `limit` texts of either label (rows of
    `labels` with a null label take no part); every text is scored whole.  A
    null or empty text gets the score of a text without a toxic word.  With no
    texts of one of the labels nothing can be learned and all scores are 0.
    """
    machine = fit_machine(*training_texts(docs, labels, limit, key, text, label))
    fitted = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, scores = batch.column("row"), np.zeros(len(batch))
            if fitted.value is not None:
                for first, last, data, bounds in text_ranges(row.field(text)):
                    scores[first:last] = fitted.value.probabilities(data, bounds)
            yield pa.RecordBatch.from_arrays([row, pa.array(scores)], names=["row", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, row_schema(docs, "score double"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels, by checksum of the id, is held out of training."""
    remainder = lambda key: F.crc32(F.col(key).cast("string").cast("binary")) % 4
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(remainder("doc_id") != 2)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "row.doc_id", (remainder("row.doc_id") == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
