"""Language of documents, and of spans within them, from scores of their words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled texts that the word scores are learned from, shared equally by the labels.
SAMPLE_ROWS = 4_000
#: Texts that a label may have at least, however many labels there are.
LABEL_ROWS = 100

#: Part of each language's probability that is spread evenly over all letter groups.
UNSEEN = 0.05

#: First and last code point of the ranges that tell scripts apart; other letters count as one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)], "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)], "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)], "Tamil": [(0xB80, 0xBFF)], "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x9FFF)],
}
#: What ``basis`` says of a document's language.
TOLD, NO_LETTERS, UNKNOWN_SCRIPT, NOTHING_LEARNED = "words", "no letters", "unknown script", "nothing learned"

#: Letters with the marks that belong to them.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Words scored at once, which bounds the memory for their letter groups.
_SCORED_WORDS = 10_000
_REMEMBERED = 400_000


def script_of(letter: str) -> str:
    point = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= point <= b for a, b in ranges)), "other")


def _grams(word: str) -> list[str]:
    """The whole word and its groups of two and three letters, borders included."""
    padded = f"<{word}>"
    return [padded, *map("".join, zip(padded, padded[1:])), *map("".join, zip(padded, padded[1:], padded[2:]))]


class LanguageModel:
    """Log-likelihood of a word's letter groups in each language that the labelled texts have."""

    def __init__(self, labelled: list[tuple[str, str]]):
        counts: dict[str, Counter] = defaultdict(Counter)
        letters: dict[str, Counter] = defaultdict(Counter)
        words: dict[str, Counter] = defaultdict(Counter)
        for language, text in labelled:
            words[language].update(_WORD.findall(text.lower()))
        for language, own in words.items():
            for word, n in own.items():
                for gram in _grams(word):
                    counts[language][gram] += n
                letters[language][script_of(word[0])] += n
        self.languages = sorted(counts)
        every = Counter()
        for own in counts.values():
            every.update(own)
        known = [gram for gram, n in every.items() if n > 1]
        totals = [sum(counts[x].values()) for x in self.languages]
        self.row = {gram: i for i, gram in enumerate(known)}
        #: One row per known group, and a last one for all others.
        shares = np.array([[counts[x][g] for x in self.languages] for g in [*known, ""]]) / totals
        # The same small share for groups not seen, so that languages with few texts gain nothing from them.
        self.scores = np.log((1 - UNSEEN) * shares + UNSEEN / len(shares)).astype(np.float32)
        #: Languages in which at least one word in a hundred has this script.
        self.candidates = {s: np.array([letters[x][s] >= 0.01 * sum(letters[x].values()) for x in self.languages])
                           for s in {s for own in letters.values() for s in own}}
        self.latin = "Latin" in self.candidates and self.candidates["Latin"].all()

    def score(self, words: list[str]) -> np.ndarray:
        """Score of each word in each language, relative to its best and at most 12 apart.

        Languages that do not use the word's script are not compared. The last column stands for
        none of the languages: it is best for words in a script that no language uses.
        """
        groups = [_grams(word) for word in words]
        size = np.array([len(g) for g in groups])
        unseen, row = len(self.scores) - 1, self.row
        total = np.add.reduceat(self.scores[[row.get(g, unseen) for own in groups for g in own]], np.cumsum(size) - size, axis=0)
        total *= (np.minimum(size, 12) / size)[:, None]
        every, none = np.ones(len(self.languages), dtype=bool), np.zeros(len(self.languages), dtype=bool)
        fitting = np.array([every if "a" <= word[0] <= "z" and self.latin else self.candidates.get(script_of(word[0]), none) for word in words])
        total = np.where(fitting, total, -np.inf)
        best = total.max(axis=1, keepdims=True)
        known = np.isfinite(best)
        scores = np.where(known, np.maximum(total - np.where(known, best, 0), -12), -12)
        return np.hstack([scores, np.where(known, -12, 0)]).astype(np.float32)


def best_paths(scores: np.ndarray, begin: np.ndarray, size: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words of several texts, one word position of all texts at a time.

    A text keeps its language from word to word, or changes it at the cost of ``penalty``.
    """
    order = np.argsort(-size, kind="stable")
    start, size = begin[order], size[order]
    label = np.zeros(len(scores), dtype=np.int16)
    if not len(scores):
        return label
    steps = int(size[0])
    running = np.cumsum(np.bincount(size, minlength=steps + 1)[::-1])[::-1]  # texts with at least n words
    total = scores[start[:running[1]]]
    came = np.zeros(scores.shape, dtype=np.int16)  # language of the word before
    stay = np.arange(scores.shape[1], dtype=np.int16)
    final = np.zeros(len(start), dtype=np.int16)
    for t in range(1, steps + 1):
        now = running[t + 1] if t < steps else 0
        final[now:running[t]] = total[now:].argmax(axis=1)
        if not now:
            break
        total = total[:now]
        top = total.argmax(axis=1)
        change = total[np.arange(now), top][:, None] - penalty
        at = start[:now] + t
        came[at] = np.where(total >= change, stay, top[:, None])
        total = np.maximum(total, change) + scores[at]
    for t in range(steps - 1, -1, -1):
        at = start[:running[t + 1]] + t
        label[at] = final[:len(at)]
        final[:len(at)] = came[at, final[:len(at)]]
    return label


def _labelled(model: LanguageModel, penalty: float, text_at: int, kept: int, chunk_words: int = 500_000):
    """Label rows of which column ``text_at`` is the text and the first ``kept`` are returned."""
    languages = [*model.languages, "und"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[str, int] = {}
        table = np.zeros((0, len(languages)), dtype=np.float32)
        for batch in (whole.slice(n, 2048) for whole in batches for n in range(0, whole.num_rows, 2048)):
            texts = batch.column(text_at).to_pylist()
            first = 0
            while first < len(texts):
                if len(index) > _REMEMBERED:
                    index.clear()
                    table = table[:0]
                ids: list[int] = []
                ends = [0]
                while first + len(ends) <= len(texts) and len(ids) < chunk_words:
                    words = _WORD.findall((texts[first + len(ends) - 1] or "").lower())
                    for word in set(words).difference(index):
                        index[word] = len(index)
                    ids.extend(map(index.__getitem__, words))
                    ends.append(len(ids))
                if len(index) > len(table):
                    new = list(islice(index, len(table), None))
                    table = np.concatenate([table, *(model.score(new[i:i + _SCORED_WORDS]) for i in range(0, len(new), _SCORED_WORDS))])
                bounds = np.array(ends)
                begin, size = bounds[:-1], np.diff(bounds)
                scores = table[np.array(ids, dtype=np.int64)]
                label = best_paths(scores, begin, size, penalty)
                owner = np.repeat(np.arange(len(size)), size)
                share = np.bincount(owner * len(languages) + label, minlength=len(size) * len(languages)).reshape(len(size), -1) / np.maximum(size, 1)[:, None]
                best = share[:, :-1].argmax(axis=1)
                told = share[np.arange(len(size)), best]
                new = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])])) if len(label) else np.zeros(0, int)
                spans: list[list] = [[] for _ in size]
                for a, b in zip(new, np.append(new[1:], len(label))):
                    spans[owner[a]].append({"language": languages[label[a]], "words": int(b - a)})
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(first, len(size)) for c in batch.columns[:kept]),
                    pa.array([languages[b] if n else "und" for b, n in zip(best, size)]),
                    pa.array(told),
                    pa.array([NO_LETTERS if not n else UNKNOWN_SCRIPT if none > s else TOLD for n, none, s in zip(size, share[:, -1], told)]),
                    pa.array(spans, pa.list_(pa.struct([("language", pa.string()), ("words", pa.int64())])))],
                    names=[*batch.schema.names[:kept], "lang_pred", "score", "basis", "spans"])
                first += len(size)

    return task


def _sample(labelled: DataFrame) -> list[tuple[str, str]]:
    """The same number of distinct texts of every label, or all if it has fewer, by hash order."""
    rows = labelled.withColumn("order", F.xxhash64("text"))
    texts = {row["label"]: row["texts"] for row in rows.groupBy("label").agg(F.approx_count_distinct("order").alias("texts")).collect()}
    if not texts:
        return []
    most = max(LABEL_ROWS, SAMPLE_ROWS // len(texts))
    # The counts are estimates, so somewhat more is read than is taken.
    last = {label: 2**63 - 1 if n <= 1.5 * most else int(1.5 * most / n * 2**64) - 2**63 for label, n in texts.items()}
    limits = labelled.sparkSession.createDataFrame(list(last.items()), labelled.select("label", F.lit(0).cast("long").alias("last")).schema)
    near = rows.join(F.broadcast(limits), "label").where(F.col("order") <= F.col("last")).select("label", "order", "text").distinct()
    taken: dict[str, list[tuple[int, str]]] = defaultdict(list)
    for label, order, text in near.collect():
        taken[label].append((order, text))
    return [(label, text) for label, own in sorted(taken.items()) for _, text in sorted(own)[:most]]


def identify_languages(documents: DataFrame, learn_from: Column, text_col: str = "text", label_col: str = "lang",
                       keep: list[str] | None = None, penalty: float = 8.0) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``basis`` and ``spans`` to the columns ``keep`` of every document.

    Word scores are learned from rows with a label where ``learn_from`` holds: for each label the
    same bounded number of distinct texts, first by a hash of the text, so neither the order of the
    rows nor copies nor a label's rarity matter. Predictions read nothing but the text. A word's script narrows the
    languages it is scored for, and a Viterbi pass with a switching penalty labels the words, so
    mixed texts fall into spans (``language``, ``words``). ``lang_pred`` is the language of most
    words and ``score`` its share of them, from 0 to 1.

    ``basis`` tells how far to trust that: ``words`` if words decided; ``unknown script`` if more
    words are in scripts of no learned language than in ``lang_pred``, which is then only the
    nearest guess (score 0 if all words are; such spans are ``und``); ``no letters`` for texts that
    are null or have no letter, which are ``und`` with score 0 and no spans; ``nothing learned`` for
    all other documents if there is no labelled text, which are ``und`` too. Repeated rows are
    labelled alike. The new columns come last, also where a column in ``keep`` has the same name.
    """
    keep = keep or [c for c in documents.columns if c != text_col]
    labelled = documents.where(learn_from & F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sample = _sample(labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")))
    if not sample:
        letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
        return documents.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.when(letters, NOTHING_LEARNED).otherwise(NO_LETTERS).alias("basis"),
                                F.lit(None).cast("array<struct<language:string,words:bigint>>").alias("spans"))
    # A text that is kept goes to Python once.
    sent = keep if text_col in keep else [*keep, text_col]
    rows = documents.select(*(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(sent)))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:len(keep)])
    return rows.mapInArrow(_labelled(LanguageModel(sample), penalty, sent.index(text_col), len(keep)),
                           f"{kinds}, lang_pred string, score double, basis string, spans array<struct<language:string,words:bigint>>"
                           ).toDF(*keep, "lang_pred", "score", "basis", "spans")
