"""Language identification with a linear-chain conditional random field.

Each word of a text gets a language, given its letters and the words around it, so that texts that
switch between languages are labelled word by word. Features of a word are its affixes and
inner letter groups, hashed, and its place in a lexicon of words that occur in one language. The
weights of features and of changes from one language to the next are learned together. The
forward-backward algorithm gives each word's probabilities; their mean is the text's.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

UNKNOWN = "und"
#: Documents of each language, on average, that a model is fitted on.
SAMPLE_DOCS = 400
#: Training texts are cut into pieces of so many words, and pieces of any languages are put together in pairs, as texts that switch.
PIECE, MAX_PIECES = 16, 16_000
ROUNDS, RATE = 40, 0.3
FEATURES = 1 << 18
GROUPS = (2, 3, 4)
#: Long texts are labelled in chains of so many words.
CHAIN = 256
#: Words that a task labels at a time.
STEP = 250_000

_words = regex.compile(r"\p{L}+")


@dataclass
class Model:
    languages: list[str]
    lexicon: dict[str, int]
    letters: np.ndarray  # weight of each hashed letter group for each language
    known: np.ndarray  # weight of being in a language's lexicon, the last row for being in none
    change: np.ndarray  # weight of each language after each


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed groups of 2 to 4 letters, word edges included, as pairs of the word's position and the group's slot."""
    text = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    of = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    positions, slots = [], []
    code = text
    for size in range(2, max(GROUPS) + 1):
        code = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + text[size - 1 :]
        whole = left[: len(code)] >= size
        mixed = (code[whole] ^ (code[whole] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        positions.append(of[: len(code)][whole])
        slots.append((mixed >> np.uint64(46)).astype(np.int64))
    return np.concatenate(positions), np.concatenate(slots)


def marginals(scores: np.ndarray, change: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label at each position, and the expected number of each change.

    Chain ``i`` has its ``sizes[i]`` rows of ``scores`` from ``starts[i]`` on; the longest chain comes first.
    """
    local = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(change)
    active = [int(np.count_nonzero(sizes > t)) for t in range(int(sizes.max(initial=0)))]
    ahead = np.empty_like(local)
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = local[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = now / now.sum(1, keepdims=True)
    changes = np.zeros_like(step)
    found = np.empty_like(local)
    behind = np.ones((len(starts), local.shape[1]))
    for t in range(len(active) - 1, -1, -1):
        at = starts[: active[t]] + t
        here = ahead[at] * behind[: active[t]]
        found[at] = here / here.sum(1, keepdims=True)
        if t:
            after = local[at] * behind[: active[t]]
            pairs = ahead[at - 1].T @ (after / ((ahead[at - 1] @ step) * after).sum(1, keepdims=True))
            changes += pairs * step
            behind[: active[t]] = after @ step.T
            behind /= behind.sum(1, keepdims=True)
    return found, changes


def _word_scores(model: Model, words: list[str], groups: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    at, slots = groups
    place = np.array([model.lexicon.get(w, -1) for w in words])
    sums = [np.bincount(at, model.letters[slots, k], len(words)) for k in range(len(model.languages))]
    return np.stack(sums, 1) + model.known[place]


def fit(samples: list[tuple[str, str]]) -> Model:
    """A model from ``(language, text)`` samples."""
    languages = sorted({lang for lang, _ in samples})
    pieces, seen = [], defaultdict(Counter)
    for lang, text in samples:
        words = _words.findall(text.lower())
        label = languages.index(lang)
        for word in words:
            seen[word][label] += 1
        pieces += [(label, words[i : i + PIECE]) for i in range(0, len(words), PIECE)]
    lexicon = {w: top for w, n in seen.items() for top, most in n.most_common(1) if most >= 3 and most >= 0.9 * n.total()}
    count = len(languages)
    model = Model(languages, lexicon, np.zeros((FEATURES, count), np.float32), np.zeros((count + 1, count)), np.zeros((count, count)))
    if not pieces:
        return model
    rng = np.random.default_rng(0)
    pieces = [pieces[i] for i in rng.permutation(len(pieces))[:MAX_PIECES]]
    pairs = sorted(([*pieces[i : i + 2]] for i in range(0, len(pieces), 2)), key=lambda p: -sum(len(w) for _, w in p))
    words = sorted({w for _, piece in pieces for w in piece})
    index = {w: i for i, w in enumerate(words)}
    ids = np.array([index[w] for pair in pairs for _, piece in pair for w in piece])
    truth = np.array([label for pair in pairs for label, piece in pair for _ in piece])
    sizes = np.array([sum(len(w) for _, w in pair) for pair in pairs])
    starts = np.cumsum(sizes) - sizes
    inner = np.ones(len(ids), bool)
    inner[starts] = False
    observed = np.zeros((count, count))
    np.add.at(observed, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)
    groups = letter_groups(words)
    place = np.array([lexicon.get(w, -1) for w in words])
    squares = [np.full(x.shape, 1e-6) for x in (model.letters, model.known, model.change)]
    for _ in range(ROUNDS):
        found, changes = marginals(_word_scores(model, words, groups)[ids], model.change, starts, sizes)
        error = -found
        error[np.arange(len(ids)), truth] += 1
        by_word = np.stack([np.bincount(ids, error[:, k], len(words)) for k in range(count)], 1)
        letters = np.stack([np.bincount(groups[1], by_word[groups[0], k], FEATURES) for k in range(count)], 1)
        known = np.zeros_like(model.known)
        np.add.at(known, place, by_word)
        for weights, slope, square in zip((model.letters, model.known, model.change), (letters, known, observed - changes), squares):
            slope = slope / len(ids) - 1e-7 * weights
            square += slope**2
            weights += RATE * slope / np.sqrt(square)
    return model


def label_texts(model: Model, texts: list[str]) -> list[tuple[str, float]]:
    """Language and probability of each text."""
    split = [_words.findall(text.lower()) for text in texts]
    chains = [(i, words[k : k + CHAIN]) for i, words in enumerate(split) for k in range(0, len(words), CHAIN)]
    if not chains or not model.languages:
        return [(UNKNOWN, 0.0)] * len(texts)
    chains.sort(key=lambda c: -len(c[1]))
    coded = pa.array([w for _, words in chains for w in words], pa.large_string()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    scores = _word_scores(model, distinct, letter_groups(distinct))[coded.indices.to_numpy()]
    sizes = np.array([len(words) for _, words in chains])
    found, _ = marginals(scores, model.change, np.cumsum(sizes) - sizes, sizes)
    of = np.repeat([i for i, _ in chains], sizes)
    total = np.stack([np.bincount(of, found[:, k], len(texts)) for k in range(found.shape[1])], 1)
    share = total / np.maximum(total.sum(1, keepdims=True), 1e-300)
    return [(model.languages[row.argmax()], min(float(row.max()), 1.0)) if words else (UNKNOWN, 0.0) for row, words in zip(share, split)]


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in portions of about ``STEP`` words, or one longer text."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        size += len(portion[-1]) // 5
        if size >= STEP:
            yield portion
            portion, size = [], 0
    yield portion


def language(text: Column, model: Model) -> Column:
    """``(lang_pred, score)`` of a text: ``und`` and 0 if it is null or has no letters."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def label(texts: pa.Array) -> pa.Array:
        rows = [row for portion in _portions(texts) for row in label_texts(shared.value, portion)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())], ["lang_pred", "score"])

    return label(text)


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit a model on a sample of the rows of ``docs`` that have ``lang`` and ``text``: about ``sample_docs`` for each language.

    Without any such row, the model calls every text ``und``.
    """
    labelled = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_003)) / 1_000_003
    picked = labelled.join(F.broadcast(counts), "lang").where(draw * F.col("rows") < sample_docs)  # a row for each language
    return fit(sorted(map(tuple, picked.select("lang", "text").collect())))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """One row ``(doc_id, lang_pred, score)`` per row of ``docs``, from its ``text`` alone."""
    return docs.select("doc_id", language(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of all ``documents``. A quarter of them, by a checksum of ``doc_id``, is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
