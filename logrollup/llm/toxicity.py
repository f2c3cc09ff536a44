"""Score texts for toxicity by clauses that a weighted pattern grammar accepts.

Words turn into symbols: insult, threat, target, negation, speech verb, or other. Small transducers
rewrite the symbols of a clause one after another: negation weakens an insult that follows it
closely, a speech verb marks what follows as someone else's words, and a target nearby, before an
insult or on either side of a threat, aims it at a person. They are composed into a single machine. The score weighs what the
machine finds in the clauses of a text; a single word counts only through its clause.

Insults and their stems are learned from labelled texts, as are the weights, so languages without a
word list work as well.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrollup.llm.working import in_small_batches

#: Labelled texts of either kind that the grammar learns from, at most.
SAMPLE_TEXTS = 4000
TOXIC_SCORE = 0.7

INSULTS = "idiot imbécile imbécil moron scum stupid trottel"
THREATS = "destroy golpear hurt kill matar murder töten tuer umbringen"
TARGETS = "du er he ihr il ils sie she they tu usted vosotros vous you your"
NEGATIONS = "jamais kein keine never nicht no not nunca pas"
SPEECH_VERBS = "called claimed dijo dit said sagte says wrote"

#: Symbols: a word's own, then what the transducers make of insults and threats.
OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH = "oitgns"
NEGATED, QUOTED, AIMED_INSULT, AIMED_THREAT = "dqIT"
SYMBOLS = OTHER + INSULT + THREAT + TARGET + NEGATION + SPEECH + NEGATED + QUOTED + AIMED_INSULT + AIMED_THREAT
#: What a text is weighed by, with the weights to start from.
FOUND = {INSULT: 2.0, AIMED_INSULT: 3.0, AIMED_THREAT: 3.0, NEGATED: 0.5, QUOTED: 0.5}
BASE_WEIGHT = -3.0

Transducer = dict[tuple[int, str], tuple[int, str]]


def after(trigger: str, reach: int | None, rewrite: dict[str, str]) -> Transducer:
    """Rewrites symbols that come up to reach symbols after the trigger, or any later for None."""
    steps: Transducer = {}
    for state in range((reach or 1) + 1):
        for symbol in SYMBOLS:
            then = state if reach is None else max(0, state - 1)
            out = rewrite.get(symbol, symbol) if state else symbol
            steps[state, symbol] = (reach or 1, symbol) if symbol == trigger else (then, out)
    return steps


def compose(first: Transducer, second: Transducer) -> Transducer:
    """A transducer that does at once what second does to the output of first."""
    steps: Transducer = {}
    numbers, waiting = {(0, 0): 0}, [(0, 0)]
    for pair in waiting:
        for symbol in SYMBOLS:
            one, out = first[pair[0], symbol]
            two, out = second[pair[1], out]
            if (one, two) not in numbers:
                numbers[one, two] = len(numbers)
                waiting.append((one, two))
            steps[numbers[pair], symbol] = numbers[one, two], out
    return steps


#: What negation and reported speech leave of a clause, then aimed by targets before, and threats else by targets after.
_MEANT = compose(after(NEGATION, 2, {INSULT: NEGATED, THREAT: OTHER}), after(SPEECH, None, {INSULT: QUOTED, THREAT: OTHER}))
GRAMMAR = compose(
    compose(_MEANT, after(TARGET, 4, {INSULT: AIMED_INSULT, THREAT: AIMED_THREAT})), after(THREAT, 2, {TARGET: AIMED_THREAT})
)

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"\w+")
_SHORT_NOT = re.compile(r"n['’]t\b")


@dataclass
class ToxicityGrammar:
    """Word symbols and weights; score() applies them to a text column."""

    insults: list[str] = field(default_factory=INSULTS.split)
    stems: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=lambda: [BASE_WEIGHT, *FOUND.values()])

    def _prepare(self) -> None:
        lists = ((SPEECH, SPEECH_VERBS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS))
        self._symbols = {word: symbol for symbol, words in lists for word in words.split()}
        self._symbols |= dict.fromkeys(self.insults, INSULT)
        self._stems = tuple(self.stems)
        words = "|".join(map(re.escape, sorted({*self.insults, *THREATS.split()})))
        stems = "|".join(map(re.escape, self.stems))
        self._any = re.compile(rf"\b(?:(?:{words})\b" + (rf"|(?:{stems}))" if stems else ")"))

    def found(self, text: str | None) -> tuple[int, ...]:
        """How often the grammar finds each kind of clause pattern in a text."""
        if not hasattr(self, "_any"):
            self._prepare()
        text = (text or "").lower()
        if not self._any.search(text):
            return (0,) * len(FOUND)
        counts: Counter[str] = Counter()
        for clause in _CLAUSE.split(text):
            if self._any.search(clause):
                state = 0
                for word in _WORD.findall(_SHORT_NOT.sub(" not", clause)):
                    symbol = self._symbols.get(word) or (INSULT if word.startswith(self._stems) else OTHER)
                    state, out = GRAMMAR[state, symbol]
                    counts[out] += 1
        return tuple(counts[kind] for kind in FOUND)

    def score_of(self, found: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-(self.weights[0] + np.dot(self.weights[1:], found)))))

    def score(self, text: Column) -> Column:
        """Toxicity of a text from 0 to 1; null and empty texts get the score of a text without findings."""

        def scores(texts: pd.Series) -> pd.Series:
            return texts.map(lambda x: self.score_of(self.found(x)), na_action=None).astype("float64")

        return F.pandas_udf(scores, "double")(text)


def _features(word: str) -> list[str]:
    """A word, marked by its end, and its stems of 4 to 8 letters."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 8) + 1))]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words and stems of toxic texts: the number of texts, and which of 64 groups of neighbours they have."""
    for batch in batches:
        groups: defaultdict[str, int] = defaultdict(int)
        texts: Counter[str] = Counter()
        for text in batch["text"].to_pylist():
            words = ["", *_WORD.findall((text or "").lower()), ""]
            seen = set()
            for before, word, next_ in zip(words, words[1:], words[2:], strict=False):
                group = 1 << (zlib.crc32(f"{before} {next_}".encode()) & 63)
                for feature in _features(word):
                    groups[feature] |= group
                    seen.add(feature)
            texts.update(seen)
        contexts = pa.array([groups[x] for x in texts], pa.uint64()).view(pa.int64())
        columns = [pa.array(list(texts), pa.string()), contexts, pa.array(list(texts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "contexts", "texts"])


def _texts_with(features: set[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                words = set(_WORD.findall((text or "").lower()))
                texts.update({f for word in words for f in _features(word)} & features)
            columns = [pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["feature", "texts"])

    return count


def _shortest_telling(texts: dict[str, int]) -> list[str]:
    """Of words and stems that extend each other, the shortest that no longer one nearly stands for."""
    kept: set[str] = set()
    longer: defaultdict[str, int] = defaultdict(int)
    for feature, n in texts.items():
        for stem in {*_features(feature.rstrip("$"))[1:]} - {feature}:
            longer[stem] = max(longer[stem], n)
    for feature in sorted(texts, key=len):
        word = feature.rstrip("$")
        covered = any(word[:n] in kept for n in range(4, len(word) + 1))
        if not covered and longer[feature] < 0.75 * texts[feature]:
            kept.add(feature)
    return sorted(kept, key=lambda f: (-texts[f], f))


def _fitted(rows: list[tuple[tuple[int, ...], int, int]]) -> list[float]:
    """Weights of a logistic model, drawn towards the starting weights; rows are (found, toxic, texts)."""
    start = np.array([BASE_WEIGHT, *FOUND.values()])
    x = np.array([(1, *found) for found, _, _ in rows], float)
    toxic, n = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
    weights = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (toxic - p)) - (weights - start)
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(len(start)), slope)
        weights += np.clip(step, -2, 2)
    return weights.tolist()


def learn_grammar(docs: DataFrame, labels: DataFrame) -> ToxicityGrammar:
    """Learn insults and weights from labelled texts.

    labels has doc_id and toxic (0 or 1; rows with null in either are left out). At most
    SAMPLE_TEXTS texts of each kind are read, chosen by a hash of doc_id. A word or stem counts as an
    insult if it stands between many different neighbours in toxic texts (copies of one text don't
    make it one) and hardly ever occurs in others. Without toxic labels the built-in lists stand.
    """
    docs = in_small_batches(docs)
    ids = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = [ids.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(SAMPLE_TEXTS) for kind in (0, 1)]
    # At most 2 * SAMPLE_TEXTS rows, whatever the size of labels.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").cache()
    sizes = dict(sample.groupBy("toxic").count().collect())
    grammar = ToxicityGrammar()
    if len(sizes) == 2:
        toxic, clean = (sample.where(F.col("toxic") == kind).select("text") for kind in (1, 0))
        least = max(4, sizes[1] // 100)
        found = toxic.mapInArrow(_contexts, "feature string, contexts long, texts long").groupBy("feature")
        found = found.agg(F.bit_or("contexts").alias("contexts"), F.sum("texts").alias("texts"))
        found = found.where((F.col("texts") >= least) & (F.bit_count("contexts") >= min(least, 12)))
        # Each stands in one toxic text of a hundred at least, so they are at most as many as a hundred such texts have.
        texts = {r.feature: r.texts for r in found.collect()}
        other = clean.mapInArrow(_texts_with(set(texts)), "feature string, texts long").groupBy("feature").sum("texts")
        other = dict(other.collect())
        telling = {f: n for f, n in texts.items() if other.get(f, 0) / sizes[0] <= 0.02 * n / sizes[1]}
        learned = _shortest_telling(telling)
        grammar.insults = sorted({*grammar.insults, *(f[:-1] for f in learned if f.endswith("$"))})
        grammar.stems = [f for f in learned if not f.endswith("$")]
        findings = F.pandas_udf(lambda texts: texts.map(grammar.found).map(list), "array<int>")
        rows = sample.select("toxic", findings("text").alias("found")).groupBy("toxic", "found").count().collect()
        grammar = ToxicityGrammar(grammar.insults, grammar.stems, _fitted([(tuple(r[1]), r[0], r[2]) for r in rows]))
    sample.unpersist()
    return grammar


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that score below TOXIC_SCORE, unchanged, by a grammar learned from labels."""
    return docs.where(learn_grammar(docs, labels).score(F.col("text")) < TOXIC_SCORE)
