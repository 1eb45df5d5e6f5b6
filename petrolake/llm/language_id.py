"""Language of texts that may switch between languages, by a conditional random field over their words.

Each word is scored for each language by its affixes, its character n-grams and
its entry in a lexicon of frequent words; learned transitions link neighbouring
words.  Forward-backward gives each word's chance of being in each language.  A
text's language is the one with the largest expected share of its words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.llm.common import WORD

#: The model learns from about so many texts, drawn in equal numbers from each language.
SAMPLE_TEXTS = 2_000
BUCKETS = 1 << 17
UNKNOWN = "und"
#: Words in a training sequence, and in a segment of the segmented forward-backward pass.
SEQUENCE = SEGMENT = 64
#: Words that are scored at a time, and distinct words that a task remembers.
WORDS_AT_ONCE, REMEMBERED = 400_000, 400_000

_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; raised digits and fractions are none."""
    return any(map(str.isalpha, text))


def normal_form(word: str) -> str:
    """The word in lower case without digits and punctuation at its ends; empty without a letter."""
    form = _EDGES.sub("", word).lower()
    return form if has_letter(form) else ""


def word_features(words: list[str], lexicon: set[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, bucket, value) of the features of each word.

    N-grams of one to four bytes run over the word between two marks, so those
    at a mark are its affixes.  Words in the lexicon have one more feature.
    """
    data = np.frombuffer("".join(f"\x01{w}\x02" for w in words).encode("utf-8", "replace"), np.uint8).astype(np.int64)
    owner = np.cumsum(data == 1) - 1
    numbers, buckets = [], []
    for n in range(1, 6):
        code = np.full(len(data) - n + 1 if len(data) >= n else 0, n, np.int64)
        for k in range(n):
            code = code * 257 + data[k : k + len(code)]
        inside = owner[: len(code)] == owner[n - 1 : n - 1 + len(code)]
        numbers.append(owner[: len(code)][inside])
        buckets.append((code[inside] * 0x9E3779B1 >> 12) % BUCKETS)
    numbers, buckets = np.concatenate(numbers), np.concatenate(buckets)
    values = 4 / np.maximum(np.bincount(numbers, minlength=len(words)), 1)[numbers]
    known = np.array([k for k, w in enumerate(words) if w in lexicon], np.int64)
    entries = np.array([zlib.crc32(words[k].encode("utf-8", "replace")) % BUCKETS for k in known], np.int64)
    return np.concatenate([numbers, known]), np.concatenate([buckets, entries]), np.concatenate([values, np.ones(len(known))])


@dataclass
class LanguageModel:
    """``weights`` by bucket and language, ``transitions`` from row to column, as logarithms."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: set[str]

    def scores(self, words: list[str]) -> np.ndarray:
        """One row of scores per word; words without letters are neutral."""
        numbers, buckets, values = word_features(words, self.lexicon)
        out = np.column_stack([np.bincount(numbers, values * w[buckets], len(words)) for w in self.weights.T])
        out[[k for k, w in enumerate(words) if not w]] = 0
        return out


def word_chances(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Chance of each language for each word of several texts, by forward-backward.

    ``scores`` holds the words of all texts one after the other.  All texts are
    cut into segments that advance in step.  A first pass gives the matrix by
    which each segment turns a state before it into one behind it; these
    matrices carry the states along each text; a second pass fills the
    segments.  So a very long text takes no more steps than many short ones.
    """
    k, move = scores.shape[1], np.exp(transitions - transitions.max())
    segments = -(-lengths // SEGMENT)
    first = np.cumsum(segments) - segments
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = first[text] * SEGMENT + at
    n = int(segments.sum())
    emit, real = np.ones((n * SEGMENT, k)), np.zeros(n * SEGMENT, bool)
    emit[place], real[place] = np.exp(scores - scores.max(axis=1, keepdims=True)), True
    emit, real = emit.reshape(n, SEGMENT, k), real.reshape(n, SEGMENT)

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / x.reshape(len(x), -1).sum(axis=1).reshape(-1, *[1] * (x.ndim - 1))

    through = np.tile(np.eye(k), (n, 1, 1))
    for t in range(SEGMENT):
        step = scaled((through @ move) * emit[:, t, None, :])
        through = np.where(real[:, t, None, None], step, through)
    before, behind = np.full((n, k), 1 / k), np.full((n, k), 1 / k)
    for j in range(1, int(segments.max(initial=0))):
        now = first[segments > j] + j
        before[now] = scaled(np.einsum("sk,skl->sl", before[now - 1], through[now - 1]))
        now = (first + segments - 1)[segments > j] - j
        behind[now] = scaled(np.einsum("skl,sl->sk", through[now + 1], behind[now + 1]))
    chances = np.empty_like(emit)
    state = before
    for t in range(SEGMENT):
        state = np.where(real[:, t, None], scaled((state @ move) * emit[:, t]), state)
        chances[:, t] = state
    state = behind
    for t in reversed(range(SEGMENT)):
        chances[:, t] *= state
        state = np.where(real[:, t, None], scaled((state * emit[:, t]) @ move.T), state)
    chances = chances.reshape(-1, k)[place]
    return chances / chances.sum(axis=1, keepdims=True)


def learn(texts: list[str], labels: list[str], epochs: int = 1, batch: int = 32) -> LanguageModel:
    """Fit by AdaGrad on the likelihood of word labels.

    Texts are cut into runs of a few words that are strung together at random,
    so that the model sees changes of language.
    """
    random, languages = np.random.default_rng(0), sorted(set(labels))
    runs: list[tuple[int, list[str]]] = []
    counts: Counter = Counter()
    for text, label in zip(texts, labels):
        words = [w for w in map(normal_form, WORD.findall(text)) if w]
        counts.update(words)
        at = 0
        while at < len(words):
            size = int(random.integers(5, 60))
            runs.append((languages.index(label), words[at : at + size]))
            at += size
    lexicon = {w for w, n in counts.most_common(20_000) if n >= 5}
    model = LanguageModel(languages, np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2), lexicon)
    seen, seen_moves = np.full(model.weights.shape, 1e-4), np.full(model.transitions.shape, 1e-4)
    for _ in range(epochs):
        order = random.permutation(len(runs))
        words = [w for i in order for w in runs[i][1]]
        truth = np.repeat([runs[i][0] for i in order], [len(runs[i][1]) for i in order]).astype(int)
        # The last batch is filled up with words from the start, so that every word is learned from.
        size = len(words) + -len(words) % (SEQUENCE * batch)
        words, truth = list(islice(cycle(words), size)), np.resize(truth, size)
        for start in range(0, size, SEQUENCE * batch):
            _improve(model, words[start : start + SEQUENCE * batch], truth[start : start + SEQUENCE * batch], batch, seen, seen_moves)
    return model


def _improve(model: LanguageModel, words: list[str], truth: np.ndarray, batch: int, seen: np.ndarray, seen_moves: np.ndarray) -> None:
    """One step of gradient ascent on ``batch`` sequences."""
    k = len(model.languages)
    numbers, buckets, values = word_features(words, model.lexicon)
    scores = np.column_stack([np.bincount(numbers, values * w[buckets], len(words)) for w in model.weights.T]).reshape(batch, -1, k)
    move, emit = np.exp(model.transitions), np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    state = np.full((batch, k), 1 / k)
    for t in range(emit.shape[1]):
        state = (state @ move) * emit[:, t]
        ahead[:, t] = state = state / state.sum(axis=1, keepdims=True)
    for t in range(emit.shape[1] - 1, 0, -1):
        state = (back[:, t] * emit[:, t]) @ move.T
        back[:, t - 1] = state / state.sum(axis=1, keepdims=True)
    chance = ahead * back
    chance /= chance.sum(axis=2, keepdims=True)
    known = np.eye(k)[truth].reshape(batch, -1, k)
    pairs = ahead[:, :-1, :, None] * move * (emit * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    slope_moves = (known[:, :-1, :, None] * known[:, 1:, None, :] - pairs).sum(axis=(0, 1)) / batch
    error = (known - chance).reshape(-1, k)
    for language in range(k):
        slope = np.bincount(buckets, values * error[numbers, language], BUCKETS) / batch
        seen[:, language] += slope**2
        model.weights[:, language] += 0.3 * slope / np.sqrt(seen[:, language])
    seen_moves += slope_moves**2
    model.transitions += 0.1 * slope_moves / np.sqrt(seen_moves)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from a sample of the rows that have a text and a language.

    The bound ``sample_texts`` holds on average.  Without such rows the model
    knows no language and every prediction is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, sample_texts / len(sizes) / n)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) < share * (1 << 30)).toArrow()
    return learn(sample["text"].to_pylist(), sample["lang"].to_pylist())


class _Scored(dict):
    """Rows of a score table by word; words are scored in bulk when first met.  Row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        self.model, self.table, self.forms = model, model.scores([""]), {"": 0}

    def rows(self, words: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
            self.table, self.forms = self.table[:1], {"": 0}
        new = set(words).difference(self)
        forms = dict(zip(new, map(normal_form, new)))
        unscored = sorted(set(forms.values()).difference(self.forms))
        if unscored:
            self.forms.update(zip(unscored, range(len(self.table), len(self.table) + len(unscored))))
            self.table = np.concatenate([self.table, self.model.scores(unscored)])
        self.update((w, self.forms[f]) for w, f in forms.items())
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def language_column(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text; ``und`` and 0 for NULL and texts without letters."""

    def label(texts: list[str], scored: _Scored) -> list[tuple[str, float]]:
        words = [WORD.findall(t) for t in texts]
        lengths = np.array(list(map(len, words)))
        flat = [w for ws in words for w in ws]
        rows = scored.rows(flat)
        chances = word_chances(scored.table[rows], lengths, model.transitions)
        chances[rows == 0] = 0  # words without letters have no say
        sums = np.add.reduceat(chances, np.cumsum(lengths) - lengths)
        best, total = sums.argmax(axis=1), sums.sum(axis=1)
        return [(model.languages[b], min(1.0, float(s[b] / t))) if t > 0 else (UNKNOWN, 0.0) for b, s, t in zip(best, sums, total)]

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scored = _Scored(model) if model.languages else None
        for texts in batches:
            out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
            group: list[int] = []
            size = 0
            for i, value in enumerate(texts):
                if scored is not None and isinstance(value, str) and has_letter(value):
                    group.append(i)
                    size += len(value) // 5
                if group and (size > WORDS_AT_ONCE or i == len(texts) - 1):
                    for at, found in zip(group, label([texts.iloc[j] for j in group], scored)):
                        out[at] = found
                    group, size = [], 0
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text)
