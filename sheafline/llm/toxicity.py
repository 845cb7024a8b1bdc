"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps the words of a clause to grammar symbols, and the composed transducers weight each
abusive match by its context: "you are an idiot" scores far higher than "he said I am not an
idiot". A text's score is a logistic function of three features: the total weight of its matched
clauses, that weight per word, and the severity of its worst match, which is independent of length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.llm.frames import make_text_udf, valid_utf8_text, expand_struct
from sheafline.llm.lexicon import Lexicon, learn_insults
from sheafline.llm.transducers import PRIOR_FACTORS, ClauseGrammar
from sheafline.llm.words import TokenizedTexts, split_normalized_words
from sheafline.sources.scratch import materialize

_CLAUSE_DELIMITER_TABLE = bytes(byte in b".!?;\n" for byte in range(256))

# Indicator matrix: row w marks the factors that are set in bitmask w.
_FACTOR_INDICATORS = (
    np.arange(2 ** len(PRIOR_FACTORS))[:, None] >> np.arange(len(PRIOR_FACTORS)) & 1
)

# Prior logistic parameters: the intercept, then the amount, density and severity coefficients.
_PRIOR_CURVE = (-4.0, 6.0, 2.0, 12.0)

# Prior standard deviations of the log factors and of the logistic parameters.
_FACTOR_SPREAD, _CURVE_SPREAD = 0.25, 5.0

_CLAUSES_SCHEMA = "array<struct<first_word: bigint, end_word: bigint, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults``, grammar ``factors`` and logistic ``curve``. Defaults need no training."""

    insults: Mapping[str, float] = field(default_factory=dict)
    factors: Mapping[str, float] = field(default_factory=PRIOR_FACTORS.copy)
    curve: tuple[float, float, float, float] = _PRIOR_CURVE


def _find_abusive_clauses(
    words: TokenizedTexts, lexicon: Lexicon, grammar: ClauseGrammar
) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Yield (text index, start word, end word, weight sums, weight maxima) per abusive clause.

    The sums and maxima of the lexicon weights are indexed by factor bitmask. A word repeated in the
    same clause and context counts once.
    """
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    term_to_entry = lexicon.entries_of(encoded.dictionary)

    delimiters = np.flatnonzero(
        np.frombuffer(words.data.translate(_CLAUSE_DELIMITER_TABLE), bool)
    )
    bounds = np.concatenate(([0], np.searchsorted(words.starts, delimiters)))
    triggers = np.flatnonzero(lexicon.may_be_abuse[term_to_entry][term_ids])
    # The grammar only matches clauses that contain a trigger word, so skip the rest.
    for clause_id in np.unique(np.searchsorted(bounds, triggers, "right")):
        start, end = bounds[clause_id - 1 : clause_id + 1]
        matches = grammar.matches(
            lexicon.symbols_of(term_to_entry[term_ids[start:end]])
        )
        sums, maxima = np.zeros((2, len(_FACTOR_INDICATORS)))
        for term_id, mask in {
            (term_ids[start + position], mask) for position, mask in matches
        }:
            term_weight = lexicon.weights[term_to_entry[term_id]]
            sums[mask], maxima[mask] = sums[mask] + term_weight, max(
                maxima[mask], term_weight
            )
        if matches:
            text_id = np.searchsorted(words.offsets, start, "right") - 1
            yield text_id, start - words.offsets[text_id], end - words.offsets[
                text_id
            ], sums, maxima


def _log_odds(
    curve: np.ndarray,
    total_weight: np.ndarray,
    max_weight: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Compute the toxicity log-odds from the amount, density and severity features.

    Amount saturates beyond two insults, and density beyond one insult per 200 words. Text length is
    smoothed by adding 100 words, so mild abuse in a short text does not yield a high density.
    Severity measures how far context raises a single match above the maximum weight of a word alone.
    """
    amount = total_weight / (total_weight + 2)
    density = total_weight / (total_weight + (n_words + 100) / 200)
    severity = 1 - 1 / np.maximum(max_weight, 1)
    return curve[0] + curve[1] * amount + curve[2] * density + curve[3] * severity


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the matched ``abusive_clauses`` for each full text.

    Scoring uses only the text and requires no shuffle. Null and empty texts get the same score as
    any other text without abuse. Null ids and duplicate rows are preserved, and existing columns
    with the output names are overwritten.
    """
    lexicon = Lexicon(model.insults)
    grammar = ClauseGrammar()
    multipliers = np.exp(
        _FACTOR_INDICATORS @ np.log([model.factors[name] for name in PRIOR_FACTORS])
    )

    def score_batch(texts: pa.Array) -> list:
        words = split_normalized_words(texts)
        clauses = [[] for _ in range(len(texts))]
        max_weight = np.zeros(len(texts))
        for text_id, start, end, sums, maxima in _find_abusive_clauses(
            words, lexicon, grammar
        ):
            clauses[text_id].append((start, end, round(sums @ multipliers, 9)))
            max_weight[text_id] = max(max_weight[text_id], (maxima * multipliers).max())
        total_weight = np.array(
            [sum(weight for *_, weight in text_clauses) for text_clauses in clauses]
        )
        return list(
            zip(
                _sigmoid(
                    _log_odds(model.curve, total_weight, max_weight, words.counts)
                ),
                clauses,
            )
        )

    score_udf = make_text_udf(
        score_batch, f"toxicity double, abusive_clauses {_CLAUSES_SCHEMA}"
    )
    return expand_struct(docs, score_udf(valid_utf8_text()))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit the insults, context factors and logistic curve to the binary ``labels.toxic`` column.

    Samples up to ``max_examples`` labels, taking those with the lowest ``doc_id`` hash. Null ids
    and labels are skipped. Texts are deduplicated and count as toxic if any duplicate is labelled
    toxic. Returns the default model unless both classes are present.
    """
    valid_labels = labels.where(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = materialize(
        labelled.select(valid_utf8_text().alias("text"), "toxic")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", F.xxhash64("text")),
        "toxicity-examples",
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    insults = learn_insults(examples)
    lexicon = Lexicon(insults)
    grammar = ClauseGrammar()

    def extract_features(texts: pa.Array) -> list:
        words = split_normalized_words(texts)
        text_sums, text_maxima = np.zeros((2, len(texts), len(_FACTOR_INDICATORS)))
        for text_id, _, _, sums, maxima in _find_abusive_clauses(
            words, lexicon, grammar
        ):
            text_sums[text_id] += sums
            text_maxima[text_id] = np.maximum(text_maxima[text_id], maxima)
        return list(np.column_stack((words.counts, text_sums, text_maxima)))

    features_col = make_text_udf(extract_features, "array<double>")("text").alias(
        "measures"
    )
    table = (
        examples.select("example", "toxic", features_col).toArrow().sort_by("example")
    )
    features = np.stack(table["measures"].to_numpy())
    is_toxic = table["toxic"].to_numpy()
    factors, curve = _fit_weights(
        *np.hsplit(features[:, 1:], 2), features[:, 0], is_toxic
    )
    return ToxicityModel(
        insults, dict(zip(PRIOR_FACTORS, factors, strict=True)), tuple(curve)
    )


def _fit_weights(
    sums: np.ndarray, maxima: np.ndarray, n_words: np.ndarray, is_toxic: np.ndarray
) -> tuple[list, list]:
    """Compute MAP estimates of the factors and curve under normal priors, by damped Gauss-Newton."""
    n_factors = len(PRIOR_FACTORS)
    prior = np.concatenate((np.log(list(PRIOR_FACTORS.values())), _PRIOR_CURVE))
    precision = (
        np.repeat([_FACTOR_SPREAD, _CURVE_SPREAD], [n_factors, len(_PRIOR_CURVE)]) ** -2
    )

    def predict_logits(params: np.ndarray) -> np.ndarray:
        multipliers = np.exp(_FACTOR_INDICATORS @ params[:n_factors])
        max_weight = (maxima * multipliers).max(axis=1)
        return _log_odds(params[n_factors:], sums @ multipliers, max_weight, n_words)

    params, epsilon = prior, 1e-6
    for _ in range(200):
        logits = predict_logits(params)
        perturbed_logits = np.array(
            [
                predict_logits(perturbed)
                for perturbed in params + epsilon * np.eye(len(prior))
            ]
        )
        jacobian = (perturbed_logits - logits) / epsilon
        predicted = _sigmoid(logits)
        gradient = jacobian @ (predicted - is_toxic) + precision * (params - prior)
        hessian = (jacobian * predicted * (1 - predicted)) @ jacobian.T + np.diag(
            precision
        )
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(2, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    factors = np.exp(params[:n_factors])
    curve = params[n_factors:]
    return factors.round(4).tolist(), curve.round(4).tolist()
