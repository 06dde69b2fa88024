"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers are composed into one machine that reads the words of a
clause as symbols (insult, threat, target, negation, speech verb and so on).
Two of them find insults and threats made of several words, such as "a waste
of space" or "I will bury you". The others weigh each insult or threat, of one
word or several, by what surrounds it: "not an idiot" counts less than "you
idiot". Single words are a built-in list, and words or word beginnings learned
from labelled texts; learned forms of a listed threat stay threats. A
logistic curve, fitted to the same labels, turns the weights of a document's
clauses into a score from 0 to 1.
"""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmtally.llm.files import written

#: Words with a fixed meaning in the grammar, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot moron loser scum trash stupid pathetic worthless disgusting clown "
              "trottel abschaum versager imbécile ordure connard idiota basura escoria estúpido",
    "threat": "kill hurt destroy strangle murder töten umbringen tuer frapper matar golpear",
    "target": "you your he she they them du ihr dich tu vous toi usted tú ellos",
    "negation": "not never no isn't nicht kein nie pas jamais nunca",
    "speech": "said says claimed wrote quoted sagte schrieb dit écrit dijo escribió",
    # These mean nothing alone, only within an insult or threat of several words.
    "heap": "piece waste pile sack stück haufen tas morceau pedazo montón",
    "of": "of de von",
    "refuse": "space air garbage filth dirt dreck merde mierda",
    "intent": "will gonna shall i'll we'll werde werden vais allons voy vamos",
    "harm": "bury burn crush smash beat hunt begraben verbrennen brûler écraser quemar aplastar",
}
#: Log-odds weight of built-in insults and threats.
BUILT_IN_WEIGHT = 3.0
#: Labelled texts used for fitting, at most; chosen by a hash of their id.
FIT_ROWS = 20_000
#: Evidence (G statistic) a learned word needs, high because very many words are tried.
LEAST_EVIDENCE = 18.0
#: Texts whose terms a task adds up before it passes them on.
COUNTED_TEXTS = 200
#: Words whose meaning a task remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Lengths of word beginnings that are tried beside whole words.
STEMS = range(4, 9)
#: A document is toxic from this score on.
THRESHOLD = 0.3

TOKEN = re.compile(r"[\w']+|[.!?;\n]")
CLAUSE_END = "end"


@dataclass(frozen=True)
class Transducer:
    """States and arcs ``(state, symbol) -> (state, output)``.

    A symbol without an arc leads back to the state's ``rest`` state (itself
    by default) with the output ``plain``. Weighing machines put out factors."""

    start: object
    arcs: dict
    rest: dict = field(default_factory=dict)
    plain: object = 1.0

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), self.plain)

    def states(self) -> set:
        return {self.start, *(s for s, _ in self.arcs), *(s for s, _ in self.arcs.values()), *self.rest}


def compose(a: Transducer, b: Transducer, joined=operator.mul) -> Transducer:
    """The machine that reads each symbol with both and joins their outputs."""
    arcs = {}
    for x in a.states():
        for y in b.states():
            for symbol in (*WORDS, "other"):
                (p, f), (q, g) = a.step(x, symbol), b.step(y, symbol)
                arcs[(x, y), symbol] = ((p, q), joined(f, g))
    return Transducer((a.start, b.start), arcs)


def cascade(phrases: Transducer, weighing: Transducer) -> Transducer:
    """The machine whose outputs are the factor of a word itself, and that of
    the phrase which the word completes (0 for none). ``weighing`` reads the
    word first and then the phrase."""
    arcs = {}
    for x in phrases.states():
        for y in weighing.states():
            for symbol in (*WORDS, "other"):
                (p, phrase), (q, factor) = phrases.step(x, symbol), weighing.step(y, symbol)
                whole = 0.0
                if phrase:
                    q, whole = weighing.step(q, phrase)
                arcs[(x, y), symbol] = ((p, q), (factor, whole))
    return Transducer((phrases.start, weighing.start), arcs)


#: "A waste of space", "Stück Dreck": a heap of something worthless.
INSULT = Transducer("clause", {
    ("clause", "heap"): ("heap", None), ("heap", "heap"): ("heap", None), ("heap", "of"): ("heap", None),
    ("heap", "refuse"): ("clause", "insult"), ("heap", "insult"): ("clause", "insult"),
}, {"heap": "clause"}, plain=None)
#: "I will bury you", "we'll never hurt them": an intent, a harm and whom it is aimed at.
THREAT = Transducer("clause", {
    ("clause", "intent"): ("intent", None),
    ("intent", "harm"): ("harm", None), ("intent", "threat"): ("harm", None),
    ("harm", "target"): ("clause", "threat"),
}, {"harm": "clause"}, plain=None)


#: An insult up to three words after a negation counts a third.
NEGATION = Transducer(0, {
    **{(left, "negation"): (3, 1.0) for left in range(4)},
    **{(left, kind): (0, 0.33) for left in (1, 2, 3) for kind in ("insult", "threat")},
}, {3: 2, 2: 1, 1: 0})
#: What follows a speech verb in its clause counts half.
SPEECH = Transducer("direct", {
    ("direct", "speech"): ("reported", 1.0),
    ("reported", "insult"): ("reported", 0.5), ("reported", "threat"): ("reported", 0.5),
})
#: Aimed insults count more, and threats hardly count without a target.
TARGET = Transducer("nobody", {
    ("nobody", "target"): ("somebody", 1.0), ("nobody", "threat"): ("nobody", 0.2),
    ("somebody", "insult"): ("somebody", 1.5), ("somebody", "threat"): ("somebody", 1.5),
})
GRAMMAR = cascade(compose(INSULT, THREAT, lambda insult, threat: insult or threat),
                  compose(NEGATION, compose(SPEECH, TARGET)))
#: Without one of these symbols, no clause of a text weighs anything.
TELLING = {"insult", "threat", "refuse", "harm"}


class _Symbols(dict):
    """Symbol and weight of each word, looked up when first met."""

    def __init__(self, learned: dict[str, float]):
        self._ends = {mark: (CLAUSE_END, 0.0) for mark in ".!?;\n"}
        super().__init__(self._ends)
        self._fixed = {w: (kind, BUILT_IN_WEIGHT * (kind in ("insult", "threat")))
                       for kind, words in WORDS.items() for w in words.split()}
        self._learned = learned

    def __missing__(self, word: str):
        stems = [self._learned.get(f"{word[:n]}*", 0.0) for n in STEMS if n <= len(word)]
        weight = max([self._learned.get(word, 0.0), *stems])
        found = self._fixed.get(word, ("other", 0.0))
        if weight:
            listed = {found[0], *(self._fixed.get(word[:n], found)[0] for n in STEMS)}  # "kill" of "killing"
            found = ("threat" if "threat" in listed else "insult", weight)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.update(self._ends)
        self[word] = found
        return found


def clause_features(text: str | None, symbols: _Symbols) -> tuple[float, float, float]:
    """Sum, largest and per-word weight of a text's matched clauses, on log scales."""
    read = list(map(symbols.__getitem__, TOKEN.findall((text or "").lower())))
    if TELLING.isdisjoint(kind for kind, _ in set(read)):
        return 0.0, 0.0, 0.0
    total = most = clause = 0.0
    state, arcs = GRAMMAR.start, GRAMMAR.arcs
    for kind, weight in read:
        if kind == CLAUSE_END:
            total, most, clause, state = total + clause, max(most, clause), 0.0, GRAMMAR.start
            continue
        state, (factor, phrase) = arcs[state, kind]
        if kind in ("insult", "threat"):
            clause += weight * factor
        if phrase:
            clause += BUILT_IN_WEIGHT * phrase
    total, most = total + clause, max(most, clause)
    return math.log1p(total), math.log1p(most), math.log1p(100 * total / len(read))


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their weights, and the logistic curve over clause features."""

    learned: dict[str, float]
    #: Intercept and a coefficient for each clause feature; these serve when labels show only one class.
    curve: tuple[float, ...] = (-4.0, 1.0, 1.0, 1.0)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + features @ np.array(self.curve[1:]), -30, 30)))


def _terms(text: str) -> set[str]:
    words = set(TOKEN.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in STEMS if n <= len(w)}


def _term_counts(examples: DataFrame, name: str, tried: frozenset | None = None) -> DataFrame:
    """How many of some example texts have each term, or each of the terms ``tried``."""

    def count(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for at in range(0, len(batch), COUNTED_TEXTS):
                seen = Counter()
                for text in batch["text"][at:at + COUNTED_TEXTS]:
                    seen.update(_terms(text) if tried is None else _terms(text) & tried)
                yield pd.DataFrame(seen.items(), columns=["term", name])

    counted = examples.select("text").mapInPandas(count, f"term string, {name} long")
    return counted.groupBy("term").agg(F.sum(name).alias(name))


def _evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int):
    """G statistic of a word's counts against an even spread over both classes."""
    share = n_toxic / (n_toxic + n_clean)
    part = lambda seen, expected: seen * F.log((seen + 1e-9) / expected)
    both = toxic + clean
    return 2 * (part(toxic, both * share) + part(clean, both * (1 - share)))


def fit(examples: DataFrame) -> ToxicityModel:
    """Fits a model to written ``examples (text, toxic)``, at most ``FIT_ROWS`` rows.

    Words that too few toxic texts have are not counted in the clean ones.
    Rows without a text or label are left out. Without any row of one class,
    only the built-in words and a fixed curve are used."""
    examples = examples.where("text is not null and toxic in (0, 1)")
    counts = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({})

    # Enough evidence takes so many toxic texts, even of a word that no clean text has.
    least = math.ceil(LEAST_EVIDENCE / (2 * math.log((n_toxic + n_clean) / n_toxic)))
    toxic = written(examples.sparkSession, _term_counts(examples.where("toxic = 1"), "toxic").where(
        F.col("toxic") >= least), "toxic-terms")
    tried = frozenset(r.term for r in toxic.select("term").collect())
    terms = toxic.join(_term_counts(examples.where("toxic = 0"), "clean", tried), "term", "left").na.fill(0)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    strong = (terms.select("term", odds.alias("weight"),
                           _evidence(F.col("toxic"), F.col("clean"), n_toxic, n_clean).alias("evidence"))
              .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") > 2)))  # few, as the examples are
    learned = {r.term: r.weight for r in strong.collect()}
    rows = np.array(_with_features(examples.select("text", "toxic"), learned)
                    .select("toxic", "total", "most", "rate").collect(), float)
    return ToxicityModel(learned, _logistic(rows[:, 1:], rows[:, 0]))


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Coefficients by Newton's method with a small ridge."""
    x, w = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * w
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        w = w + change * min(1.0, 5 / (np.abs(change).max() + 1e-9))
    return tuple(w.tolist())


def _with_features(docs: DataFrame, learned: dict[str, float]) -> DataFrame:
    def run(batches: Iterator) -> Iterator:
        symbols = _Symbols(learned)
        for batch in batches:
            found = [clause_features(text, symbols) for text in batch.pop("text")]
            batch["total"], batch["most"], batch["rate"] = np.array(found, float).reshape(-1, 3).T
            yield batch

    kept = [f for f in docs.schema if f.name != "text"]
    added = [T.StructField(name, T.DoubleType()) for name in ("total", "most", "rate")]
    return docs.select(*[f.name for f in kept], "text").mapInPandas(run, T.StructType([*kept, *added]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every row of ``docs (doc_id,
    text)``; null and empty texts get the score of a text without matches."""
    c = model.curve
    logit = F.lit(c[0]) + F.col("total") * c[1] + F.col("most") * c[2] + F.col("rate") * c[3]
    return _with_features(docs.select("doc_id", "text"), model.learned).select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("toxicity"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        symbols = _Symbols(model.learned)
        for batch in batches:
            found = [clause_features(text, symbols) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(model.scores(np.array(found, float).reshape(-1, 3)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits a model to the labelled documents outside the held-out quarter, at
    most ``FIT_ROWS`` of them. Only their ids are broadcast."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return fit(written(docs.sparkSession, examples, "toxicity-examples"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_to_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
