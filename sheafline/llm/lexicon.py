"""Lexicon for the toxicity grammar, with support for learning insults from labelled texts.

A pattern is either an exact word or a stem followed by a ``*`` wildcard that matches any suffix.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafline.llm.frames import make_text_udf
from sheafline.llm.transducers import (
    DOOM,
    HARM,
    INSULT,
    INTENT,
    NEGATOR,
    PERSON,
    REPORT,
    VICTIM,
    WORD,
    YOU,
)
from sheafline.llm.words import to_list_array, split_normalized_words
from sheafline.operators.skew import skew_join, top_row_per_key
from sheafline.sources.scratch import materialize

# Built-in grammar words in English, German, French and Spanish. "t" comes from tokenizing "n't".
# The WORD entries are stop words, used only to detect the language of a clause.
GRAMMAR_WORDS = {
    "en": {
        WORD: "a an and are i in is it of the this to we",
        YOU: "you yourself",
        VICTIM: "him her",
        PERSON: "your he she they them",
        NEGATOR: "not no never nobody t",
        REPORT: "said says called calls wrote told claimed quoted",
        INTENT: "will ll gonna going shall should deserve deserves",
        HARM: "kill murder hurt stab shoot strangle",
        DOOM: "die",
    },
    "de": {
        WORD: "bist das der die ein eine ich in ist und wir zu",
        YOU: "du",
        VICTIM: "dich euch ihn",
        PERSON: "dir er",
        NEGATOR: "nicht kein keine nie niemals",
        REPORT: "sagt sagte nannte schrieb",
        INTENT: "werde werden wirst will sollst",
        HARM: "töten umbringen erschießen erwürgen",
        DOOM: "sterben verrecken",
    },
    "fr": {
        WORD: "a de es est et je la le les ne un une",
        YOU: "tu toi",
        VICTIM: "te vous",
        NEGATOR: "pas jamais",
        REPORT: "dit écrit",
        INTENT: "vais vas allons",
        HARM: "tuer étrangler",
        DOOM: "mourir crever",
    },
    "es": {
        WORD: "a de el es la los que un una y yo",
        YOU: "tú usted eres",
        VICTIM: "te",
        NEGATOR: "no nunca",
        REPORT: "dice dijo llamó",
        INTENT: "voy vas vamos",
        HARM: "matar estrangular",
        DOOM: "morir",
    },
}

# Seed insults that apply even without training labels.
COMMON_INSULTS = (
    "asshole bastard cretin dumbass idiot idiota idiots imbecile moron morons stupid"
)

# Confidence that a built-in insult or a threat is abusive.
BUILT_IN_WEIGHT = 0.9

_STEM_LENGTHS = range(4, 9)

# Minimum ratio of an insult's frequency in toxic texts to its frequency in clean texts.
_MIN_RATE_RATIO = 8

# Decay factor: each insult in a text leaves this fraction of the label's credit to weaker ones.
_UNEXPLAINED = 0.6


def _stems(words: pa.Array) -> Iterator[pa.Array]:
    for length in _STEM_LENGTHS:
        yield pc.utf8_slice_codeunits(words, 0, length)


class Lexicon:
    """Map words to grammar symbols and weights, using built-in words and ``insults`` patterns."""

    def __init__(self, insults: Mapping[str, float]):
        vocabs = [
            {
                word: symbol
                for symbol, words in language.items()
                for word in words.split()
            }
            for language in GRAMMAR_WORDS.values()
        ]
        grammar_weights = {word: BUILT_IN_WEIGHT for vocab in vocabs for word in vocab}
        entries = (
            dict.fromkeys(COMMON_INSULTS.split(), BUILT_IN_WEIGHT)
            | {**insults}
            | grammar_weights
        )
        self._words = pa.array(entries, pa.large_string())
        stems = [pattern[:-1] if pattern.endswith("*") else None for pattern in entries]
        self._stems = pa.array(stems, pa.large_string())

        # The last entry is the fallback for out-of-vocabulary words.
        self.weights = np.array([*entries.values(), 0.0])
        default_symbols = {
            word: WORD if word in grammar_weights else INSULT for word in entries
        } | {"": WORD}
        self._is_known = np.array(
            [[word in vocab for vocab in vocabs] for word in default_symbols]
        )
        self._symbols = np.array(
            [
                [vocab.get(word, symbol) for vocab in vocabs]
                for word, symbol in default_symbols.items()
            ]
        )
        self.may_be_abuse = np.isin(self._symbols, (INSULT, HARM, DOOM)).any(axis=1)

    def entries_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's entry index by exact match, then by longest stem, or -1 if unknown."""
        stem_indices = [pc.index_in(stems, self._stems) for stems in _stems(words)]
        indices = pc.coalesce(pc.index_in(words, self._words), *reversed(stem_indices))
        return indices.fill_null(-1).to_numpy()

    def symbols_of(self, clause: np.ndarray) -> list[int]:
        """Map a clause's entries to symbols, using the first language with the most matches."""
        return self._symbols[
            clause, self._is_known[clause].sum(axis=0).argmax()
        ].tolist()


def _word_lists(texts: pa.Array) -> pa.Array:
    words = split_normalized_words(texts)
    return to_list_array(words.offsets, words.strings().cast(pa.string()))


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its wildcard stem patterns."""
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in _STEM_LENGTHS
    )
    return F.array_compact(F.array(word, *stems))


def learn_insults(examples: DataFrame) -> dict[str, float]:
    """Learn insult patterns and weights from texts with an ``example`` id and a ``toxic`` label.

    Every pattern is counted and tested for being significantly more frequent in toxic texts, and
    each word is assigned to its strongest matching pattern. Credit for each toxic label is then
    attributed to the text's words, strongest first, with geometric decay. A pattern is kept if its
    total credit is at least 1, which filters out benign words that only co-occur with insults. This
    also limits the result to at most 2.5 patterns per toxic text.
    """
    words = F.array_distinct(make_text_udf(_word_lists, "array<string>")("text"))
    occurrences = examples.select(
        "example", "toxic", F.explode_outer(words).alias("word")
    ).dropna()
    counts = [
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    ]
    vocabulary = materialize(occurrences.groupBy("word").agg(*counts), "toxicity-words")
    totals = vocabulary.agg(F.sum("n_toxic"), F.sum("n_clean"), F.count("*")).first()
    if not all(totals):
        return {}

    matches = vocabulary.withColumn(
        "pattern", F.explode(_word_and_stems(F.col("word")))
    )
    significant_patterns = materialize(
        _select_significant_patterns(matches, *totals), "toxicity-patterns"
    )
    toxic_words = matches.where(F.col("n_toxic") > 0).select("word", "pattern")
    best_patterns = top_row_per_key(
        skew_join(toxic_words, significant_patterns, ["pattern"]), ["word"], "strength"
    )

    n_stronger = (
        F.row_number().over(Window.partitionBy("example").orderBy(F.desc("strength")))
        - 1
    )
    credit = (F.pow(_UNEXPLAINED, n_stronger) * F.col("weight") ** 4).cast(
        "decimal(12,9)"
    )
    selected_patterns = (
        skew_join(occurrences.where("toxic"), best_patterns, ["word"])
        .withColumn("explains", credit)
        .groupBy("pattern", "weight")
        .agg(F.sum("explains").alias("explains"))
        .where(F.col("explains") >= 1)
    )
    return dict(sorted(selected_patterns.select("pattern", "weight").collect()))


def _select_significant_patterns(
    matches: DataFrame, total_toxic: int, total_clean: int, vocab_size: int
) -> DataFrame:
    """Return patterns that pass a G-test corrected for multiple testing, weighted from 0.5 to 1."""
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    pattern = F.col("pattern")

    def log_likelihood(count: Column, total: int) -> Column:
        expected = (n_toxic + n_clean) * total / (total_toxic + total_clean)
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0)

    log_likelihood_ratio = log_likelihood(n_toxic, total_toxic) + log_likelihood(
        n_clean, total_clean
    )
    rate_ratio = n_toxic / (n_clean + 0.5) * (total_clean / total_toxic)
    weight = rate_ratio / (rate_ratio + _MIN_RATE_RATIO)
    # Break ties in favor of the most specific pattern.
    strength = F.struct(
        n_toxic * weight**4, ~pattern.endswith("*"), F.length(pattern), pattern
    )
    return (
        matches.groupBy(pattern)
        .agg(F.sum(n_toxic).alias("n_toxic"), F.sum(n_clean).alias("n_clean"))
        .where(
            (rate_ratio >= _MIN_RATE_RATIO)
            & (log_likelihood_ratio >= math.log(vocab_size))
        )
        .select(pattern, weight.alias("weight"), strength.alias("strength"))
    )
