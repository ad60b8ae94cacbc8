"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit a binary classifier over
hashed three-byte sequences tells the languages with a 1 from those with a 0.
A text's language is the one whose codeword loses least against the margins of
all classifiers; a classifier weighs more the better it parts the languages it
was trained on.  A text whose best two languages are close is flagged.

The classifiers are log odds of sequence frequencies, so training is one count
over all labelled documents, and the model has a fixed size for each language.

Defined results: null texts and texts without a letter are ``und``; without any
labelled document every text is; rows with a null ``lang`` teach nothing; with
one language it is always predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.llm.hashing import SLOTS, ngram_counts
from tabgraph.llm.texts import each_text, map_texts
from tabgraph.session import read_table

UNKNOWN = "und"
#: Up to so many languages every way to part them in two gets a bit; beyond, bits are drawn.
EXHAUSTIVE = 5
#: A text is ambiguous when its language's share of the weight is below this.
AMBIGUOUS = 0.6


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; no two rows are equal and every column has both signs."""
    if languages <= EXHAUSTIVE:
        columns = [c for c in product((1, -1), repeat=languages) if c[:1] == (1,) and -1 in c]
        return np.array(columns or [()] * languages, int).reshape(-1, languages).T
    bits = 10 * int(np.ceil(np.log2(languages)))
    draw = np.random.default_rng(languages)
    while True:
        code = draw.choice((-1, 1), (languages, bits))
        if len(np.unique(code, axis=0)) == languages and (np.abs(code.sum(axis=0)) < languages).all():
            return code


class LanguageModel:
    """Bit classifiers and codewords, from the counts of hashed sequences in each language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        self.code = codewords(len(names)) if names else np.zeros((0, 0), int)
        smooth = counts + 0.5
        share = smooth / smooth.sum(axis=1, keepdims=True) if names else counts
        ones, zeros = (self.code.T > 0).astype(float), (self.code.T < 0).astype(float)
        mean = [side @ share / np.maximum(side.sum(axis=1, keepdims=True), 1) for side in (ones, zeros)]
        odds = np.log(mean[0] / mean[1]) if self.code.size else np.zeros((0, counts.shape[1]))
        expected = self.code.T * (odds @ share.T)  # how far each bit's margin lies on the right side
        least = np.maximum(expected.min(axis=1, initial=np.inf), 1e-3) if self.code.size else np.zeros(0)
        self.odds = (odds / least[:, None]).T  # a margin of 1 is what the hardest language has
        self.weight = least / least.sum() if len(least) else least

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """The language, its share of the decoding weight, and whether the choice is ambiguous."""
        if not self.names or text is None or not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0, True
        counts = ngram_counts(text.lower())
        margins = counts @ self.odds / max(1, counts.sum())
        loss = np.logaddexp(0, -4 * self.code * margins) @ self.weight
        shares = np.exp(loss.min() - loss)
        best = int(np.argmin(loss))
        share = float(shares[best] / shares.sum())
        return self.names[best], share, len(self.names) > 1 and share < AMBIGUOUS


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1))):
            total[lang] = total.get(lang, 0) + ngram_counts((text or b"").lower())
    for lang, counts in total.items():
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(counts[slots])], ["lang", "slot", "n"])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` with a ``lang``."""
    labelled = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    rows = labelled.mapInArrow(_count_languages, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), SLOTS))
    np.add.at(counts, (np.searchsorted(np.array(names, object), rows["lang"].to_numpy(object)), rows["slot"].to_numpy()), rows["n"].to_numpy(float))
    return LanguageModel(names, counts)


def is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training: its id's checksum leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for each row of ``docs``, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: map(shared.value.predict, texts)

    return map_texts(docs, ["doc_id"], start, {"lang_pred": "string", "score": "double", "ambiguous": "boolean"})


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents; about a quarter of them is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
