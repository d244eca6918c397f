"""Document toxicity scoring based on clauses matched by a weighted grammar.

The grammar is fixed. Labelled documents are used to learn additional insults, in any language, and to calibrate
the mapping from clause weights to a probability. A document's score depends only on its text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servocast.llm.batches import limit_arrow_batch_size, release_memory
from servocast.llm.clause_grammar import (
    CUE_CLASSES,
    FUNCTION_WORDS,
    QUOTES,
    Grammar,
    Symbol,
)
from servocast.llm.shuffles import select_id_and_text, materialise, broadcast_if_small
from servocast.llm.spelling import SpellingNormaliser

# Seed lexicon of common insults, available without any labelled data.
KNOWN_INSULTS = """
    asshole assholes bastard bastards bitch clown cretin degenerate dimwit disgusting dumb dumbass fool fools
    idiot idiotic idiots imbecile jerk loser losers lowlife moron moronic morons pathetic scum scumbag stupid
    trash vermin worthless abschaum arschloch dummkopf vollidiot abruti connard crétin imbécile estúpido
    gilipollas idiota imbécil
""".split()

STEM_LENGTHS = range(4, 9)
# A term is learned if the documents containing it are mostly toxic, the association is significant (by
# log-likelihood ratio), and it matches one of the top-ranked words in enough toxic documents.
MIN_PRECISION = 0.5
MIN_EVIDENCE = 10.0
TELLING_WORDS = 3
MIN_DOCUMENTS = 2

_WORD = r"[\p{L}\p{N}]+(?:'\p{L}+)?"
_TOKEN = rf"{_WORD}|[{QUOTES},:.!?;\n]"
# Matches a complete quotation or an unpaired quote mark, which would otherwise make the rest of its line look quoted.
_QUOTATION = rf"([{QUOTES}][^{QUOTES}\n]*+[{QUOTES}])|[{QUOTES}]"
_MAX_CACHED_WORDS = 2**16


class _Lexicon(dict):
    """Lazily populated cache mapping each token to its grammar symbol and weight."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self.insults = insults
        self.closed = {
            word: (symbol, 1.0)
            for symbol, words in FUNCTION_WORDS.items()
            for word in words.split()
        }
        self.closed["\n"] = (Symbol.LINE_END, 1.0)
        self.beginnings = {term[: STEM_LENGTHS.start] for term in insults}
        self.plain = (Symbol.WORD, 1.0)

    def __missing__(self, token: str) -> tuple[Symbol, float]:
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
        entry = self.closed.get(token, self.plain)
        if entry is self.plain and token[: STEM_LENGTHS.start] in self.beginnings:
            terms = (
                token,
                *(
                    f"{token[:length]}*"
                    for length in reversed(STEM_LENGTHS)
                    if length <= len(token)
                ),
            )
            entry = next(
                (
                    (Symbol.INSULT, self.insults[term])
                    for term in terms
                    if term in self.insults
                ),
                entry,
            )
        self[token] = entry
        return entry


class _ClauseMatcher:
    """Per-task matcher that normalises and tokenises text, then applies the grammar."""

    def __init__(self, grammar: Grammar, insults: Mapping[str, float]) -> None:
        terms = [
            *insults,
            *(
                word
                for symbol in CUE_CLASSES
                for word in FUNCTION_WORDS[symbol].split()
            ),
        ]
        self.grammar = grammar
        self.lexicon = _Lexicon(insults)
        self.spell_plainly = SpellingNormaliser(
            term for term in terms if not term.endswith("*")
        )
        self.token = regex.compile(_TOKEN)
        self.quotation = regex.compile(_QUOTATION)
        self.cues = ahocorasick.Automaton()
        for term in terms:
            self.cues.add_word(term.rstrip("*"), term)
        self.cues.make_automaton()

    def match(self, text: str | None) -> tuple[int, float, int]:
        normalised = self.spell_plainly(text or "")
        if next(self.cues.iter(normalised), None) is None:
            return 0, 0.0, 0
        tokens = self.token.findall(self.quotation.sub(r"\1 ", normalised))
        weights = list(
            self.grammar.clause_weights(map(self.lexicon.__getitem__, tokens))
        )
        return len(weights), sum(weights, 0.0), len(tokens) if weights else 0


def _candidate_terms(word: Column) -> Column:
    """Return the lexicon terms that could match a word, most specific last: its stems, then the word itself."""
    stems = [
        F.when(
            F.length(word) >= length, F.concat(F.substring(word, 1, length), F.lit("*"))
        )
        for length in STEM_LENGTHS
    ]
    return F.array_compact(F.array(*stems, word))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Return a stratified sample, deduplicated by text within each class, with sample weights in ``stands_for``."""
    texts_df = select_id_and_text(docs)
    labels_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labels_df = materialise(
        labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    clean_df, toxic_df = (
        labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        .withColumn(
            "stands_for", F.lit(max(1.0, class_counts.get(label, 0) / per_class))
        )
        for label in (0, 1)
    )
    sample_df = texts_df.join(F.broadcast(clean_df.unionByName(toxic_df)), "doc_id")
    return materialise(
        sample_df.groupBy("text", "toxic", "stands_for").agg(
            F.min("doc_id").alias("doc_id")
        )
    )


def _learn_insults(
    sample_df: DataFrame, known_insults: Iterable[str]
) -> dict[str, float]:
    """Learn the words and stems that indicate toxicity, weighted by the fraction of their documents that are toxic.

    Near duplicates of a toxic document make all its rare words look toxic. Real insults still rank higher
    because they also occur elsewhere, so each document contributes only its top-ranked words.
    Words that are benign in this corpus are down-weighted, even if they are in ``known_insults`` or match a learned stem.
    """
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    )
    words_df = sample_df.select(
        "doc_id", "toxic", "stands_for", F.explode(distinct_words).alias("word")
    )
    toxic, clean = F.col("toxic"), 1 - F.col("toxic")
    counts = {
        "hits": toxic,
        "misses": clean,
        "all_hits": toxic * F.col("stands_for"),
        "all_uses": F.col("stands_for"),
    }
    word_counts_df = materialise(
        words_df.groupBy("word").agg(
            *[F.sum(col).alias(name) for name, col in counts.items()]
        )
    )
    toxic_count, clean_count = word_counts_df.agg(
        F.sum("hits"), F.sum("misses")
    ).first()
    if not toxic_count or not clean_count:
        return {}

    hits = F.col("hits")
    misses = F.col("misses")
    base_rate = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = hits * F.log(
        hits / (hits + misses) / base_rate
    ) + F.coalesce(misses * F.log(misses / (hits + misses) / (1 - base_rate)), F.lit(0))
    candidates_df = (
        word_counts_df.select(
            F.explode(_candidate_terms(F.col("word"))).alias("term"), *counts
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .filter(hits > base_rate * (hits + misses))
        .select(
            "term",
            log_likelihood_ratio.alias("evidence"),
            (F.col("all_hits") / (F.col("all_uses") + 1)).alias("precision"),
        )
        .filter(
            (F.col("evidence") >= MIN_EVIDENCE) & (F.col("precision") >= MIN_PRECISION)
        )
    )
    learned_df = (
        words_df.filter("toxic = 1")
        .select(
            "doc_id",
            "word",
            F.posexplode(_candidate_terms(F.col("word"))).alias("specificity", "term"),
        )
        .join(broadcast_if_small(materialise(candidates_df)), "term")
        .groupBy("doc_id", "word")
        .agg(
            F.max(F.struct("evidence", "specificity", "term", "precision")).alias(
                "best"
            )
        )
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("best"))),
        )
        .filter(F.col("rank") <= TELLING_WORDS)
        .groupBy("best.term", "best.precision")
        .agg(F.count_distinct("doc_id").alias("documents"))
        .filter(F.col("documents") >= MIN_DOCUMENTS)
    )
    insults = {term: precision for term, precision, _ in learned_df.collect()}
    word_weight = (F.col("all_hits") + 1) / (F.col("all_uses") + 1)
    matches_insult = F.exists(
        _candidate_terms(F.col("word")), lambda term: term.isin(*insults)
    )
    is_false_positive = (
        (misses >= MIN_DOCUMENTS) & (word_weight < MIN_PRECISION) & matches_insult
    )
    reweighted_df = word_counts_df.filter(
        F.col("word").isin(*known_insults) | is_false_positive
    ).select("word", word_weight)
    return {
        term: round(weight, 6)
        for term, weight in [*reweighted_df.collect(), *insults.items()]
    }


def _extract_features(match_stats: Column) -> list[Column]:
    """Return the calibration features: an intercept and the log-scaled clause weight, in total and per 100 tokens."""
    return [
        F.lit(1.0),
        F.log1p(match_stats["weight"]),
        F.log1p(100 * match_stats["weight"] / (match_stats["tokens"] + 10)),
    ]


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, regularised towards ``prior`` so small samples don't overfit."""
    coefficients = prior
    for _ in range(100):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (weights * (predicted - labels)) + coefficients - prior
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.linalg.norm(step))
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon (words, or stems ending in ``*``) and its calibration coefficients.

    The default model needs no labelled data.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(KNOWN_INSULTS, 1.0)
    )
    coefficients: tuple[float, float, float] = (-5.0, 3.0, 1.2)

    def fit(
        self, docs: DataFrame, labels: DataFrame, per_class: int = 5000
    ) -> ToxicityModel:
        """Return a copy of this model, extended and calibrated on at most ``per_class`` documents of each class.

        ``labels`` has ``doc_id`` and ``toxic`` columns. Null labels and labels with no matching document are
        ignored, and conflicting labels resolve to toxic. If either class is missing, the model is returned unchanged.
        """
        sample_df = _sample_training_data(docs, labels, per_class)
        extended = replace(
            self, insults={**self.insults, **_learn_insults(sample_df, self.insults)}
        )
        rows = sample_df.select(
            "toxic", "stands_for", *_extract_features(extended.matches(F.col("text")))
        ).collect()
        if len({row.toxic for row in rows}) < 2:
            return self
        train_data = np.array(sorted(rows))
        coefficients = _calibrate(
            train_data[:, 2:],
            train_data[:, 0],
            train_data[:, 1],
            np.array(self.coefficients),
        )
        return replace(extended, coefficients=tuple(coefficients.tolist()))

    def matches(self, text: Column) -> Column:
        """Match the grammar against the full text and return a struct of match statistics.

        It holds the number of matched ``clauses``, their total ``weight`` and the number of ``tokens`` in the
        text (0 if nothing matched).
        """
        grammar = Grammar.compose()
        insults = dict(self.insults)
        result_type = pa.struct(
            {"clauses": pa.int64(), "weight": pa.float64(), "tokens": pa.int64()}
        )

        def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _ClauseMatcher(grammar, insults)
            for batch in batches:
                yield pa.array(
                    [matcher.match(value.as_py()) for value in batch], result_type
                )
            release_memory()

        limit_arrow_batch_size(SparkSession.active())
        return F.arrow_udf(match_batches, "clauses long, weight double, tokens long")(
            text.cast("string")
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score the same as a text with no matches."""
        logit = sum(
            coef * feature
            for coef, feature in zip(
                self.coefficients, _extract_features(self.matches(text))
            )
        )
        return 1 / (1 + F.exp(-logit))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns.

    Each row is scored on its full text alone, so null ids, duplicate rows and other columns have no effect.
    """
    return docs.filter(model.score(F.col("text")) < threshold)
