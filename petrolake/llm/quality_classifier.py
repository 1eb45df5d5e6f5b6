"""Quality classifier trained on weak labels.

Simple heuristics vote on every document.  Expectation-maximisation over the
counts of vote patterns estimates how accurate each heuristic is and how likely
each pattern means a good text.  These posteriors are the labels from which a
linear scorer over hashed words and word shapes learns.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.llm.common import utf8_words
from petrolake.llm.quality_rules import class_histogram, is_plain_word, language_references
from petrolake.session import stored

#: The scorer learns from about so many documents, drawn evenly from all; votes are counted over all documents.
SAMPLE_DOCUMENTS = 10_000
BUCKETS = 1 << 16
KEEP_FROM = 0.5
#: A heuristic that objected to a larger share of good texts would be of no use.
MOST_WRONG_OBJECTIONS = 0.2
#: Texts with fewer words get no votes; the scorer still judges them.
MIN_WORDS_TO_VOTE = 10

#: Frequent function words of English, German, French and Spanish; those of other languages come from the corpus.
FUNCTION_WORDS = frozenset(
    "the of and to in a is that it for on was as with be by are this from or "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les des en un du une est que pour qui dans par sur au "
    "el y los se del las por con no una su para es al".encode().split()
)

#: Each heuristic: a measured share, and the bounds between which it abstains.  With the second
#: bound above the first, low shares count as good, otherwise high ones.
HEURISTICS = {
    "function words": (0.12, 0.04),
    "symbols per character": (0.01, 0.03),
    "capitals per letter": (0.1, 0.3),
    "words that repeat the one before": (0.02, 0.1),
    "words without a letter or digit": (0.03, 0.1),
    "sentence ends per word": (0.03, 0.01),
}

_HAS_LETTER = re.compile(rb"[A-Za-z0-9\x80-\xff]")
_SHAPES = [(re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"9")]


def votes(text: str, words: list[bytes], function_words: frozenset[bytes] = FUNCTION_WORDS, known_language: bool = True) -> str:
    """One character per heuristic: ``+`` good, ``-`` bad, ``0`` abstains.

    A lack of function words tells nothing about a text unless those of its language are known.
    """
    n = len(words)
    if n < MIN_WORDS_TO_VOTE:
        return "0" * len(HEURISTICS)
    lower, upper, _, blanks, _, exclaiming, symbols, other = class_histogram(text).tolist()
    shares = (
        sum(map(function_words.__contains__, map(bytes.lower, words))) / n,
        (symbols + exclaiming) / (len(text) - blanks),
        upper / max(1, lower + upper + other),
        sum(map(eq, words, words[1:])) / n,
        sum(not _HAS_LETTER.search(w) for w in words) / n,
        sum(map(text.count, ".?!")) / n,
    )
    out = ""
    for share, (good, bad) in zip(shares, HEURISTICS.values()):
        sign = 1 if bad < good else -1
        out += "+" if sign * share >= sign * good else "-" if sign * share <= sign * bad else "0"
    return out if known_language or out[0] != "-" else "0" + out[1:]


def estimate_labels(patterns: dict[str, int], turns: int = 50) -> tuple[dict[str, float], np.ndarray]:
    """Chance that each vote pattern means a good text, and each heuristic's accuracy.

    Expectation-maximisation over good texts and as many kinds of bad ones as
    there are heuristics.  Texts of one kind tend to meet the same objections, so
    heuristics that object together count as one sign, not as several.  For each
    kind, and for good texts, it estimates how often every heuristic objects;
    abstentions tell nothing.  It starts from the belief that good texts meet no
    objection and that each kind is known by one heuristic's.  An objection that
    no other heuristic ever shares can therefore be a kind of its own.  The
    accuracies are the shares of bad texts (first column) and of good ones
    (second) that a heuristic judges rightly.
    """
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)
    objects = np.array([[c == "-" for c in p] for p in names], float).reshape(len(names), len(HEURISTICS))
    voted = np.array([[c != "0" for c in p] for p in names], float).reshape(objects.shape)
    belongs = np.column_stack([~objects.any(axis=1), objects]) + 0.01  # good texts first, then the kinds of bad ones
    belongs /= belongs.sum(axis=1, keepdims=True)
    # What is believed before any vote, as objections among so many votes.
    objections_before = np.vstack([np.full(len(HEURISTICS), 0.1), 1 + 8 * np.eye(len(HEURISTICS))])
    votes_before = np.array([[100.0]] + [[10.0]] * len(HEURISTICS))
    texts_before = np.array([9.0] + [1 / len(HEURISTICS)] * len(HEURISTICS))
    for _ in range(turns):
        texts = belongs * weight[:, None]
        rate = np.clip((texts.T @ objects + objections_before) / (texts.T @ voted + votes_before), 1e-4, 0.999)
        rate[0] = np.minimum(rate[0], MOST_WRONG_OBJECTIONS)
        share = (texts.sum(axis=0) + texts_before) / (weight.sum() + texts_before.sum())
        chance = np.log(share) + objects @ np.log(rate).T + (voted - objects) @ np.log(1 - rate).T
        belongs = np.exp(chance - chance.max(axis=1, keepdims=True))
        belongs /= belongs.sum(axis=1, keepdims=True)
    found = share[1:] @ rate[1:] / share[1:].sum()
    return dict(zip(names, belongs[:, 0].tolist())), np.column_stack([found, 1 - rate[0]])


@lru_cache(maxsize=200_000)
def word_buckets(word: bytes) -> tuple[int, int]:
    """Buckets of a word and of its shape, in which runs of letters or digits are one character."""
    shape = word
    for run, to in _SHAPES:
        shape = run.sub(to, shape)
    return zlib.crc32(word) % BUCKETS, zlib.crc32(shape, 1) % BUCKETS


#: Bucket that counts words equal to the word before.
REPEAT_BUCKET = zlib.crc32(b"repeat", 2) % BUCKETS


def features(words: list[bytes]) -> tuple[list[int], list[float]]:
    """Buckets of a text and the share of its words in each."""
    found = [b for w in words for b in word_buckets(w)] + [REPEAT_BUCKET] * sum(map(eq, words, words[1:]))
    buckets, counts = np.unique(np.array(found, np.int64), return_counts=True)
    return buckets.tolist(), (counts / max(1, len(words))).tolist()


@dataclass
class Scorer:
    """A fitted linear scorer; ``accuracy`` has the estimated accuracy of each heuristic."""

    weights: np.ndarray
    bias: float
    accuracy: np.ndarray


def _learn(rows: list[tuple[np.ndarray, np.ndarray, float]], epochs: int = 5, batch: int = 64) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by AdaGrad; an untrained scorer calls every text good."""
    weights, seen, bias = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6), 2.0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // batch)):
            if not len(part):
                continue
            buckets = np.concatenate([rows[i][0] for i in part])
            shares = np.concatenate([rows[i][1] for i in part])
            doc = np.repeat(np.arange(len(part)), [len(rows[i][0]) for i in part])
            score = np.bincount(doc, shares * weights[buckets], len(part)) + bias
            error = 1 / (1 + np.exp(-score)) - np.array([rows[i][2] for i in part])
            slope = np.bincount(buckets, shares * error[doc], BUCKETS) / len(part)
            seen += slope**2
            weights -= 0.5 * slope / np.sqrt(seen)
            bias -= 0.1 * error.mean()
    return weights, bias


def fit_scorer(docs: DataFrame, text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS, lang: str = "lang") -> Scorer:
    """Count votes over all rows and train on a sample of ``sample_documents`` (about).

    The common words of each language are counted first.  Texts without a
    language count as one language, and so do all if there is no such column.
    """
    rate = min(1.0, sample_documents / max(1, docs.count()))
    language = F.coalesce(F.col(lang).cast("string"), F.lit("")) if lang in docs.columns else F.lit("")
    common = language_references(docs.select(F.col(text).alias("text"), language.alias("lang"))).words
    function_words = FUNCTION_WORDS.union(w.lower() for words in common.values() for w in words if is_plain_word(w))
    languages = frozenset(common)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value, language, sampled in zip(batch["text"], batch["lang"], batch["sampled"]):
                words = utf8_words(value)
                rows.append((votes(value, words, function_words, language in languages), *(features(words) if sampled else (None, None))))
            yield pd.DataFrame(rows, columns=["votes", "buckets", "shares"])

    chosen = F.pmod(F.xxhash64(text, F.monotonically_increasing_id()), F.lit(1 << 30)) < int(rate * (1 << 30))
    rows = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), language.alias("lang"), chosen.alias("sampled"))
    voted = stored(rows.mapInPandas(vote, "votes string, buckets array<int>, shares array<float>"), "votes")
    good, accuracy = estimate_labels({r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()})
    sample = voted.where("buckets IS NOT NULL AND votes <> '000000'").toArrow().combine_chunks()
    ends = np.cumsum([0, *map(len, sample["buckets"])])
    buckets, shares = (sample[c].combine_chunks().flatten().to_numpy() for c in ("buckets", "shares"))
    rows = [(buckets[i:j], shares[i:j], good[v]) for i, j, v in zip(ends, ends[1:], sample["votes"].to_pylist())]
    return Scorer(*_learn(rows), accuracy)


def quality_score(text: Column, scorer: Scorer) -> Column:
    """Chance that a text is good; NULL for NULL texts and those without words."""
    weights, bias = scorer.weights, scorer.bias

    class WordWeights(dict):
        def __missing__(self, word: bytes) -> float:
            weight = float(weights[list(word_buckets(word))].sum())
            if len(self) < 500_000:
                self[word] = weight
            return weight

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = WordWeights()
        for texts in batches:
            out = []
            for value in texts:
                words = utf8_words(value) if isinstance(value, str) else []
                if words:
                    total = sum(map(weight.__getitem__, words)) + weights[REPEAT_BUCKET] * sum(map(eq, words, words[1:]))
                    out.append(1 / (1 + np.exp(-np.clip(total / len(words) + bias, -500, 500))))
                else:
                    out.append(None)
            yield pd.Series(out, dtype="float64")

    return score(text)


def classify_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``doc_id``, ``score`` and ``kept`` of every row.

    Rows without words have no score and are not kept.  Repeated rows each get
    the same result.  Other columns are ignored; an empty table gives no rows.
    """
    scored = docs.select(F.col(doc_id).alias("doc_id"), quality_score(F.col(text), fit_scorer(docs, text, lang=lang)).alias("score"))
    return scored.withColumn("kept", F.coalesce(F.col("score") >= KEEP_FROM, F.lit(False)))
