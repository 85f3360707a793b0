"""Language identification by a linear-chain conditional random field over words.

Every word gets scores from its affixes, its character trigrams and, if it is frequent, its own
spelling; learned transitions say how likely the language changes from one word to the next. The
forward-backward algorithm turns both into a probability of each language for each word, so text that
switches between languages is labelled word by word. A text's language is the one with the largest
share of its words.

The model is fitted on a bounded sample of labelled texts, cut into pieces and spliced so that it sees
changes of language; it is applied to all words of all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices
from retailstar.llm.words import split_words

UNDETERMINED = "und"
_REMEMBERED_WORDS = 300_000
#: Words of a text that form one chain, and words that are labelled at a time.
_CHAIN_WORDS = 64
#: Characters from which on a run without spaces is cut into several words.
_WORD_CHARS = 40
_STEP_WORDS = 150_000


@dataclass(frozen=True)
class Training:
    """Parameters. ``texts``: sampled texts for each label, of which at most ``text_chars`` characters are
    used."""

    texts: int = 300
    text_chars: int = 20_000
    features: int = 60_000
    least_count: int = 3
    sequence: int = 32
    batch: int = 256
    epochs: int = 4
    rate: float = 0.3
    seed: int = 11


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray  # feature, language
    transitions: np.ndarray  # language, next language


def labelled_words(text: str | None) -> list[bytes]:
    """The words of a text. Longer runs, as in scripts without spaces, are cut into consecutive pieces of
    at most ``_WORD_CHARS`` characters that count as words, so that all of the text is labelled."""
    words = split_words(text)
    if max(map(len, words), default=0) <= _WORD_CHARS:
        return words
    found = []
    for word in words:
        if len(word) <= _WORD_CHARS:
            found.append(word)
        else:
            run = word.decode()
            found += [run[i : i + _WORD_CHARS].encode() for i in range(0, len(run), _WORD_CHARS)]
    return found


def word_features(word: str) -> list[str]:
    """Features of a word: affixes of one to three letters, trigrams, and the word itself. Case and
    characters at the ends that are no letters do not matter; a word without a letter has none."""
    start, end = 0, len(word)
    while start < end and not word[start].isalpha():
        start += 1
    while end > start and not word[end - 1].isalpha():
        end -= 1
    word = word[start:end].lower()
    if not word:
        return []
    padded = f"^{word}$"
    affixes = [f"{padded[: n + 1]}_" for n in (1, 2, 3)] + [f"_{padded[-n - 1 :]}" for n in (1, 2, 3)]
    return [*affixes, *(padded[i : i + 3] for i in range(len(padded) - 2)), f"={word}"]


def word_scores(words: list[list[int]], weights: np.ndarray) -> np.ndarray:
    """Scores of words given as lists of feature numbers."""
    sizes = np.array([len(w) for w in words])
    scores = np.zeros((len(words), weights.shape[1]), np.float32)
    if sizes.sum():
        owner = np.repeat(np.arange(len(words)), sizes)
        picked = weights[np.fromiter(chain.from_iterable(words), np.int64, sizes.sum())]
        for k in range(weights.shape[1]):
            scores[:, k] = np.bincount(owner, picked[:, k], len(words))
    return scores / np.sqrt(np.maximum(sizes, 1))[:, None].astype(np.float32)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains ``scores`` (chain, position, language) of given lengths.

    Returns the probability of each language at each position, and the expected number of each
    transition over all chains. Positions past a chain's length are undefined and not counted.
    """
    n, length, k = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    change = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = (forward[:, t - 1] @ change) * local[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros((k, k))
    for t in range(length - 2, -1, -1):
        inside = (lengths > t + 1)[:, None]
        ahead = local[:, t + 1] * backward[:, t + 1]
        step = ahead @ change.T
        both = (forward[:, t] * step).sum(axis=1, keepdims=True)
        pairs += (forward[:, t] * (inside / both)).T @ ahead * change
        backward[:, t] = np.where(inside, step / step.sum(axis=1, keepdims=True), 1)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), pairs


def fit(texts: list[tuple[str, str]], training: Training = Training()) -> LanguageModel:
    """Fit a model to (text, language) pairs."""
    random = np.random.default_rng(training.seed)
    languages = sorted({language for _, language in texts})
    words = [[w.decode() for w in labelled_words(text)] for text, _ in texts]
    known = {w: word_features(w) for w in sorted({w for text in words for w in text})}
    counts = Counter(f for text in words for w in text for f in known[w])
    features = {f: i for i, (f, n) in enumerate(counts.most_common(training.features)) if n >= training.least_count}
    number = {w: i for i, w in enumerate(known)}
    feature_lists = [[features[f] for f in fs if f in features] for fs in known.values()]
    # Pieces of texts in random order, end to end: languages change where pieces meet.
    pieces = []
    for text, (_, language) in zip(words, texts, strict=True):
        at = 0
        while at < len(text):
            size = int(random.integers(4, 60))
            pieces.append(([number[w] for w in text[at : at + size]], languages.index(language)))
            at += size
    pieces = [pieces[i] for i in random.permutation(len(pieces))]
    stream = np.array([w for piece, _ in pieces for w in piece], np.int64)
    labels = np.repeat([label for _, label in pieces], [len(piece) for piece, _ in pieces]).astype(np.int64)
    k, length = len(languages), training.sequence
    whole = len(stream) // length * length
    weights, transitions = np.zeros((max(1, len(features)), k), np.float32), np.zeros((k, k))
    squares, transition_squares = np.full(weights.shape, 1e-6), np.full((k, k), 1e-6)
    if k < 2 or not whole:
        return LanguageModel(languages, features, weights, transitions)
    sequences, targets = stream[:whole].reshape(-1, length), labels[:whole].reshape(-1, length)
    for _ in range(training.epochs):
        for chosen in np.array_split(random.permutation(len(sequences)), max(1, len(sequences) // training.batch)):
            distinct, at = np.unique(sequences[chosen], return_inverse=True)
            lists = [feature_lists[w] for w in distinct]
            scores = word_scores(lists, weights)[at.reshape(-1)].reshape(len(chosen), length, k)
            found, pairs = marginals(scores, np.full(len(chosen), length), transitions)
            target = targets[chosen]
            error = np.eye(k)[target] - found
            by_word = np.stack([np.bincount(at.reshape(-1), error[..., j].reshape(-1), len(distinct)) for j in range(k)], axis=1)
            sizes = np.array([len(x) for x in lists])
            flat = np.array([f for x in lists for f in x], np.int64)
            spread = np.repeat(by_word / np.sqrt(np.maximum(sizes, 1))[:, None], sizes, axis=0)
            touched, place = np.unique(flat, return_inverse=True)
            gradient = np.stack([np.bincount(place, spread[:, j], len(touched)) for j in range(k)], axis=1)
            squares[touched] += gradient**2
            weights[touched] += (training.rate * gradient / np.sqrt(squares[touched])).astype(np.float32)
            seen = np.bincount((target[:, :-1] * k + target[:, 1:]).reshape(-1), minlength=k * k).reshape(k, k)
            transition_squares += (seen - pairs) ** 2
            transitions += training.rate * (seen - pairs) / np.sqrt(transition_squares)
    return LanguageModel(languages, features, weights, transitions)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id", training: Training = Training()) -> LanguageModel:
    """Fit a model to a sample of ``labelled``, drawn by hash of id: about ``training.texts`` texts per
    language, or all if there are fewer, and of a long text a random piece. Every language is learned,
    however rare. Rows without text or language are left out."""
    usable = labelled.select(
        F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("language"), F.xxhash64(F.col(id_column)).alias("draw")
    ).where("text <> '' and language is not null")
    counts = usable.groupBy("language").agg(F.count(F.lit(1)).alias("available"))
    # A thin random cut of each language first, so that ranking the draws moves few rows.
    limit = F.lit((2 * training.texts + 50) * float(1 << 30)) / F.col("available")
    cut = usable.join(F.broadcast(counts), "language").where(F.pmod("draw", F.lit(1 << 30)) < limit)
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.length("text") - training.text_chars, F.lit(0)) + 1) + 1
    cut = cut.withColumn("text", F.col("text").substr(start.cast("int"), F.lit(training.text_chars)))
    in_draw = Window.partitionBy("language").orderBy("draw", "text")
    sample = cut.withColumn("place", F.row_number().over(in_draw)).where(F.col("place") <= training.texts)
    rows = sample.select("text", "language").collect()  # at most texts rows of text_chars characters for each language
    return fit(sorted((row.text, row.language) for row in rows), training)


class Labeller:
    """Applies a model in a task; remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._place: dict[bytes, int] = {}
        self._scores = np.empty((0, len(self._model.languages)), np.float32)
        self._letters = np.empty(0, bool)

    def _places(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self._place))
        if new and len(self._place) + len(new) > _REMEMBERED_WORDS:
            self._forget()
            new = list(set(words))
        if new:
            known, letters, numbers = self._model.features, [], []
            for word in new:
                found = word_features(word.decode("utf-8", "replace"))
                letters.append(bool(found))
                numbers.append([known[f] for f in found if f in known])
            scores = word_scores(numbers, self._model.weights)
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new)), strict=True))
            self._scores = np.concatenate([self._scores, scores])
            self._letters = np.concatenate([self._letters, np.array(letters)])
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))

    def words(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for all words of ``texts`` in order, and which have letters."""
        sizes = np.array([len(t) for t in texts], np.int64)
        places = self._places([w for t in texts for w in t])
        k = len(self._model.languages)
        if not len(places):
            return np.empty((0, k)), np.empty(0, bool)
        # Cut each text into chains; lay the words out as (chain, position).
        chains = -(-sizes // _CHAIN_WORDS)
        first_chain = np.concatenate([[0], np.cumsum(chains)[:-1]])
        in_text = np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(first_chain, sizes) * _CHAIN_WORDS + in_text
        scores = np.zeros((chains.sum() * _CHAIN_WORDS, k), np.float32)
        scores[at] = self._scores[places]
        lengths = np.bincount(at // _CHAIN_WORDS, minlength=chains.sum())
        found, _ = marginals(scores.reshape(-1, _CHAIN_WORDS, k), lengths, self._model.transitions.astype(np.float32))
        return found.reshape(-1, k)[at], self._letters[places]

    def texts(self, texts: list[list[bytes]]) -> list[tuple[str, float, float]]:
        """Language, its share of words, and certainty of the words' labels for each text."""
        found, letters = self.words(texts)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[letters]
        found = found[letters]
        totals = np.stack([np.bincount(owner, found[:, j], len(texts)) for j in range(found.shape[1])], axis=1)
        counts = totals.sum(axis=1)
        best = totals.argmax(axis=1)
        sure = np.bincount(owner, found.max(axis=1), len(texts))
        return [
            (self._model.languages[b], min(1.0, float(row[b] / n)), min(1.0, float(c / n))) if n > 0 else (UNDETERMINED, 0.0, 0.0)
            for row, b, n, c in zip(totals, best, counts, sure, strict=True)
        ]


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text, from its text alone.

    Returns one row per input row: ``id``, ``language``, ``score``, the share of the text's words in
    that language (0 to 1), and ``certainty``, the mean over its words of the probability of each word's
    likeliest language, which is high also for a text that switches between languages. A null or blank
    text, one without a letter, and any text under a model that learned no language are ``und`` with
    score and certainty 0. Other columns are ignored, whatever their names.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in slices(batches):
            found: list[tuple[str, float, float]] = []
            step: list[list[bytes]] = []
            count = 0
            for text in batch.column(1).to_pylist():
                step.append(labelled_words(text))
                count += len(step[-1])
                if count >= _STEP_WORDS:
                    found += labeller.texts(step)
                    step, count = [], 0
            if step:
                found += labeller.texts(step)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([x for x, _, _ in found], pa.string()),
                    pa.array([s for _, s, _ in found], pa.float64()),
                    pa.array([c for _, _, c in found], pa.float64()),
                ],
                ["id", "language", "score", "certainty"],
            )

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    if not model.languages:
        return texts.select("id", F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"))
    return map_batches(texts, labelled, "id long, language string, score double, certainty double")
