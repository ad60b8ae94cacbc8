"""Document quality from weak labels: heuristic votes, expectation-maximisation, a hashed linear scorer.

Several rough heuristics vote "low", "high" or nothing on every document.  The
votes form few patterns, so Spark counts the patterns over all documents and
expectation-maximisation on those counts estimates how accurate each heuristic
is and how likely each pattern is to come from a good document.  These
posteriors label a bounded sample, on which a logistic scorer over hashed
three-byte sequences is trained.  The scorer then judges every whole text.

Defined results: texts without words, null or empty, score 0; rows are judged
one by one, so repeated rows get equal scores; if all documents seem of one
kind, the posteriors decide alone what the scorer learns.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.llm.hashing import SLOTS, ngram_counts
from tabgraph.llm.texts import filter_texts, map_texts
from tabgraph.session import cut_lineage, read_table

#: Documents of each kind, good and poor, that the scorer learns from.
SAMPLE = 2_000
THRESHOLD = 0.5
#: Bytes of text at which its features have half their weight.
EVIDENCE = 100
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~!"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Everything in ASCII but letters and white space.
NOT_PLAIN = bytes(b for b in range(33, 127) if not chr(b).isalpha())
LOWER = bytes(range(ord("a"), ord("z") + 1))

NONE, LOW, HIGH = 0, 1, 2


def _among(text: bytes, letters: bytes) -> int:
    """How many bytes of ``text`` are among ``letters``."""
    return len(text) - len(text.translate(None, letters))


def repeated_words(words: list[bytes]) -> int:
    """Words that equal the word before them."""
    return sum(map(bytes.__eq__, words[1:], words))


def votes(text: bytes) -> tuple[int, ...]:
    """What each heuristic says about a text with at least one word."""
    words = text.split()
    n = len(words)
    symbols = _among(text, SYMBOLS) / len(text)
    upper = _among(text, UPPER)
    capitals = upper / max(1, upper + _among(text, LOWER))
    repeats = repeated_words(words) / n
    variety = len(set(words)) / n
    stops = _among(text, b".?!") / n
    length = len(text) / n
    plain = 1 - _among(text, NOT_PLAIN) / len(text)
    tails = sum(w[-1] in SYMBOLS for w in words) / n
    return (
        LOW if symbols > 0.02 else HIGH if symbols < 0.005 else NONE,
        LOW if capitals > 0.4 else HIGH if capitals < 0.2 else NONE,
        LOW if repeats > 0.1 else HIGH if repeats < 0.03 else NONE,
        LOW if variety < 0.1 and n >= 50 else HIGH if variety > 0.4 else NONE,
        LOW if stops < 0.01 and n >= 50 else HIGH if 0.03 < stops < 0.3 else NONE,
        LOW if not 2.5 < length < 14 else HIGH if 4 < length < 9 else NONE,
        LOW if plain < 0.94 else HIGH if plain > 0.96 else NONE,
        LOW if tails > 0.1 else HIGH if tails < 0.02 else NONE,
    )


N_VOTES = 8


def pattern(text: bytes | None) -> int:
    """All votes on a text as one number in base 3; -1 for a text without words."""
    if not text or not text.strip():
        return -1
    return sum(v * 3**i for i, v in enumerate(votes(text)))


def estimate_posteriors(counts: dict[int, int], rounds: int = 200) -> np.ndarray:
    """For each vote pattern the probability that its documents are good, by expectation-maximisation.

    Given the document's kind, the heuristics are taken as independent, each
    with its own chance of every vote.  At the start any vote for "low" counts.
    """
    patterns = np.array([p[::-1] for p in product(range(3), repeat=N_VOTES)])
    weight = np.array([counts.get(i, 0) for i in range(len(patterns))], float)
    says = np.eye(3)[patterns]  # pattern, heuristic, vote
    good = np.where((patterns == LOW).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        chance = []
        for share in (1 - good, good):
            seen = np.einsum("p,phv->hv", weight * share, says) + 0.01
            prior = (weight * share).sum() + 1
            chance.append(np.log(prior) + np.einsum("phv,hv->p", says, np.log(seen / seen.sum(1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return good


def features(text: bytes) -> np.ndarray:
    """Root frequencies of the hashed sequences, and of words that repeat the one before.

    They shrink for short texts, which say little, so those stay near the usual score.
    """
    words = text.split()
    counts = np.append(ngram_counts(text), repeated_words(words) * 8)
    return (np.sqrt(counts * len(text)) / (len(text) + EVIDENCE)).astype(np.float32)


def fit_scorer(x: np.ndarray, y: np.ndarray, odds: float = 1.0, steps: int = 300, ridge: float = 1e-5) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on soft labels ``y``.

    Both kinds weigh the same; ``odds`` are those of a good document in the whole table.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    weight = (y / share + (1 - y) / (1 - share)) / 2 / len(y)
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; rows have norm 2 at most
        slope = x.T @ (weight * (1 / (1 + np.exp(-(x @ ahead))) - y)).astype(np.float32) + ridge * ahead
        new = ahead - 2 * slope
        w, ahead = new, new + step / (step + 3) * (new - w)
    w[-1] += np.log(odds)
    return w


def train(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Learn the scorer's weights from the heuristics' votes on all of ``docs``.

    ``sample`` bounds the documents of each kind that the scorer is fitted on;
    the votes and the accuracies of the heuristics cover every document.
    """

    def patterns():
        return lambda texts: ((pattern(text),) for text in texts)

    voted = cut_lineage(map_texts(docs, ["doc_id"], patterns, {"pattern": "long"}).where("pattern >= 0"))
    counts = {row["pattern"]: row["count"] for row in voted.groupBy("pattern").count().collect()}
    good = estimate_posteriors(counts)
    kinds = [[p for p in counts if (good[p] >= 0.5) == kind] for kind in (False, True)]
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [voted.where(F.col("pattern").isin(k)).orderBy(*order).limit(sample) for k in kinds if k]
    if not chosen:
        return np.zeros(SLOTS + 2, np.float32)
    ids = {row["doc_id"]: good[row["pattern"]] for part in chosen for row in part.collect()}
    picked = docs.select("doc_id", "text").join(F.broadcast(docs.sparkSession.createDataFrame([(i,) for i in ids if i is not None], "doc_id long")), "doc_id")

    def vectors():
        return lambda texts: ((features(text or b"").tobytes(),) for text in texts)

    rows = map_texts(picked, ["doc_id"], vectors, {"vector": "binary"}).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    if not rows:
        return np.zeros(SLOTS + 2, np.float32)
    x = np.array([np.frombuffer(row["vector"], np.float32) for row in rows])
    expected = sum(good[p] * n for p, n in counts.items())
    odds = (expected + 1) / (sum(counts.values()) - expected + 1)
    return fit_scorer(x, np.array([ids[row["doc_id"]] for row in rows]), odds)


def scorer(weights: np.ndarray):
    """A function from a text to its quality between 0 and 1."""

    def score(text: bytes | None) -> float:
        if not text or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(text) @ weights[:-1] + weights[-1], -50, 50))))

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, quality)`` for each row of ``docs``, by a scorer trained on the same table."""
    weights = train(docs)

    def start():
        score = scorer(weights)
        return lambda texts: ((score(text),) for text in texts)

    return map_texts(docs, ["doc_id"], start, {"quality": "double"})


def drop_poor(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose quality reaches ``threshold``, with all their columns."""
    weights = train(docs)

    def start():
        score = scorer(weights)
        return lambda text: score(text) >= threshold

    return filter_texts(docs, start)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its quality score and whether the quality filter keeps it."""
    scored = score_documents(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "quality", (F.col("quality") >= THRESHOLD).alias("kept"))
