"""Quality rules: length and repetition limits, and divergence from language references.

Two histograms of each document are compared with the same histograms of every
language in the corpus: character classes, and common words.  The distance is
the Jensen-Shannon distance (base 2, so 0 to 1) to the closest language.  Prose
lies near its language; tables, symbol noise and shouting do not.

A text with too few common words of any language is in none of them.  It is
compared by what languages share: how much of it are small letters of any
script, capitals, digits, blanks and signs, and how many words have letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.llm.common import utf8_words

#: Character classes by their ASCII members; all other characters form one more class.
CHARACTER_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t\n\r\x0b\x0c",
    ".,;:'\"()-",
    "!?",
    "#*$%&|<>@+=/\\_^~`[]{}",
)
_SYMBOL_CLASSES = set("".join(CHARACTER_CLASSES[5:]))
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Words of at most so many characters can be common words; this bounds what is counted.
COMMON_WORD_CHARACTERS = 6
#: A word is common if it makes up this share of its language's words or more.
COMMON_WORD_SHARE = 0.004
#: A label needs so many words, and so many common words without symbols, to be the reference of a language.
MIN_REFERENCE_WORDS = 1000
MIN_COMMON_WORDS = 5
#: Texts with fewer characters or words than these have no steady histogram and are not judged by it.
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 50
#: A text is in a language if it holds this share or more of the common words that are usual there.
SHARE_OF_USUAL_WORDS = 0.5
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.45

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, class_distance double, word_distance double, kept boolean"
)


def _class_of_byte() -> np.ndarray:
    """Class of each UTF-8 byte; continuation bytes get a class of their own, which is dropped."""
    table = np.full(256, len(CHARACTER_CLASSES))
    for k, members in enumerate(CHARACTER_CLASSES):
        table[list(members.encode())] = k
    table[0x80:0xC0] = len(CHARACTER_CLASSES) + 1
    return table.astype(np.uint8)


_CLASS_OF_BYTE = _class_of_byte()


def class_histogram(text: str) -> np.ndarray:
    """Characters of a text by class."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.bincount(_CLASS_OF_BYTE[data], minlength=len(CHARACTER_CLASSES) + 2)[:-1]


@dataclass
class LanguageReferences:
    """Histograms of each language: ``classes[language]`` and the shares of its common words."""

    classes: dict[str, list[float]] = field(default_factory=dict)
    words: dict[str, dict[bytes, float]] = field(default_factory=dict)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageReferences:
    """Count the references over all rows with a language and a text that passes the length and repetition rules.

    Labels with few words or hardly any common ones, such as those of junk or
    of texts in no language, give no reference.

    Each task adds up its own rows first, so the shuffle carries one row per
    task, language and short word.  At most ``1 / COMMON_WORD_SHARE`` words a
    language reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch["lang"], batch["text"]):
                words = utf8_words(value)
                if fails_base_rules(len(words), repeated_words(words)):
                    continue
                counts[language].update(filter(is_short, words))
                counts[language][b""] += len(words)
                classes[language] = classes.get(language, 0) + class_histogram(value)
        for language, counted in counts.items():
            yield pd.DataFrame({"lang": language, "class": -1, "word": list(counted), "n": list(counted.values())})
            yield pd.DataFrame({"lang": language, "class": range(len(classes[language])), "word": b"", "n": classes[language]})

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counted = rows.mapInPandas(count, "lang string, class int, word binary, n long").groupBy("lang", "class", "word").agg(F.sum("n").alias("n"))
    all_words = F.max(F.when((F.col("class") == -1) & (F.col("word") == F.lit(b"")), F.col("n")))
    totals = counted.where("class = -1 AND word = X''").groupBy("lang").agg(all_words.alias("all"))
    kept = counted.join(F.broadcast(totals), "lang").where((F.col("class") >= 0) | (F.col("n") >= F.col("all") * COMMON_WORD_SHARE))
    found, sizes = LanguageReferences(), {}
    for r in kept.collect():
        sizes[r["lang"]] = r["all"]
        if r["class"] >= 0:
            found.classes.setdefault(r["lang"], [0.0] * (len(CHARACTER_CLASSES) + 1))[r["class"]] = float(r["n"])
        elif r["word"]:
            found.words.setdefault(r["lang"], {})[bytes(r["word"])] = r["n"] / r["all"]
    languages = {x for x, n in sizes.items() if n >= MIN_REFERENCE_WORDS and sum(map(is_plain_word, found.words.get(x, ()))) >= MIN_COMMON_WORDS}
    return LanguageReferences(*({x: found_of[x] for x in languages} for found_of in (found.classes, found.words)))


def is_short(word: bytes) -> bool:
    """Whether a word may be a common one."""
    return len(word) <= COMMON_WORD_CHARACTERS or len(word) <= 4 * COMMON_WORD_CHARACTERS and len(word.decode("utf-8", "replace")) <= COMMON_WORD_CHARACTERS


def any_script(classes: np.ndarray) -> np.ndarray:
    """Histogram of character classes with the letters of other scripts among the small ones."""
    return np.concatenate([classes[..., :1] + classes[..., -1:], classes[..., 1:-1]], axis=-1)


def is_plain_word(word: bytes) -> bool:
    """Whether a word has a letter and no symbol."""
    text = word.decode("utf-8", "replace")
    return any(map(str.isalpha, text)) and not set(text) & _SYMBOL_CLASSES


def is_worded(word: bytes) -> bool:
    """Whether a word has a letter of any script."""
    return word.isalpha() or any(map(str.isalpha, word.decode("utf-8", "replace")))


def fails_base_rules(n_words: int, n_repeat_words: int) -> bool:
    """Whether a text is too short or repeats itself too much."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``p`` from the histogram ``q``; rows of zeros give 1."""
    p = p / np.maximum(p.sum(axis=-1, keepdims=True), 1e-300)
    q = q / max(q.sum(), 1e-300)
    m = (p + q) / 2

    def entropy(x):
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return np.sqrt(np.clip(entropy(m) - (entropy(p) + entropy(q)) / 2, 0, 1))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def rule_verdicts(text: Column, references: LanguageReferences) -> Column:
    """A struct with each text's counts, distances and verdict (fields: ``RESULT``).

    NULL and empty texts count no words and fail.  Without references only the
    length and repetition rules decide, and distances are NULL.
    """
    languages = sorted(references.classes)
    slots = {word: k for k, word in enumerate(sorted({w for x in references.words.values() for w in x}), 1)}
    profiles = []
    for language in languages:
        common = references.words.get(language, {})
        plain = np.array([is_plain_word(w) for w in common], bool)
        own, shares = np.array([slots[w] for w in common], int), np.array(list(common.values()))
        profiles.append((np.array(references.classes[language]), own, np.append(shares, max(0.0, 1 - shares.sum())), plain, shares[plain].sum()))

    @F.pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        rows, classes = [], np.zeros((len(texts), len(CHARACTER_CLASSES) + 1))
        common = np.zeros((len(texts), len(slots) + 1))
        for at, text in enumerate(texts):
            words = utf8_words(text)
            n = len(words)
            repeats = repeated_words(words)
            rows.append((n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeats, fails_base_rules(n, repeats)))
            classes[at] = class_histogram(text)
            common[at] = np.bincount(np.array([slots.get(w, 0) for w in words], int), minlength=len(slots) + 1)
        out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
        if languages:
            by_class, by_word = np.full((2, len(profiles), len(texts)), np.inf)
            for k, (reference, own, shares, plain, usual) in enumerate(profiles):
                mine = common[:, own]
                spoken = mine[:, plain].sum(axis=1) >= SHARE_OF_USUAL_WORDS * usual * common.sum(axis=1)
                by_class[k, spoken] = js_distance(classes[spoken], reference)
                by_word[k, spoken] = js_distance(np.column_stack([mine, common.sum(axis=1) - mine.sum(axis=1)])[spoken], shares)
            by_class, by_word = by_class.min(axis=0), by_word.min(axis=0)
            for at in np.flatnonzero(np.isinf(by_word)):  # in no language with a reference
                with_letters = sum(map(is_worded, utf8_words(texts.iloc[at])))
                by_word[at] = js_distance(np.array([with_letters, common[at].sum() - with_letters]), np.array([1, 0]))
                by_class[at] = min(js_distance(any_script(classes[at]), any_script(p[0])) for p in profiles)
            out["class_distance"] = pd.Series(by_class).where(classes.sum(axis=1) >= MIN_CHARS_FOR_CLASSES)
            out["word_distance"] = pd.Series(by_word).where(out["n_words"] >= MIN_WORDS_FOR_COMMON)
        else:
            out["class_distance"] = out["word_distance"] = np.nan
        out["kept"] = ~out["base_failed"] & ~(out["class_distance"] > MAX_CLASS_DISTANCE) & ~(out["word_distance"] > MAX_WORD_DISTANCE)
        return out.astype({"base_failed": bool, "kept": bool})

    return judge(text)


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: ``doc_id`` and the fields of ``RESULT``.

    Other columns are ignored, whatever their names.  Repeated rows each get
    their own result; an empty table gives no rows.
    """
    references = language_references(docs, text, lang)
    return docs.select(F.col(doc_id).alias("doc_id"), rule_verdicts(F.col(text), references).alias("r")).select("doc_id", "r.*")
