"""Reference implementation of the toxicity score, using regexes over each clause's word tags."""

import math
import re

from sheafline.llm.lexicon import BUILT_IN_WEIGHT, COMMON_INSULTS, GRAMMAR_WORDS

# Tags in symbol order: Word, Insult, Harm, Doom, Will, You, Victim, Person, Negator and Report.
WORD_TAGS = "wIHDWYVPNR"


def get_insult_weight(word, insults):
    if any(
        word in terms.split()
        for language in GRAMMAR_WORDS.values()
        for terms in language.values()
    ):
        return None
    weights = dict.fromkeys(COMMON_INSULTS.split(), BUILT_IN_WEIGHT) | insults
    patterns = [word, *(f"{word[:prefix_len]}*" for prefix_len in range(8, 3, -1))]
    return next((weights[pattern] for pattern in patterns if pattern in weights), None)


def tag_words(words, insults):
    lexicons = [
        {
            word: WORD_TAGS[symbol]
            for symbol, terms in language.items()
            for word in terms.split()
        }
        for language in GRAMMAR_WORDS.values()
    ]
    best_lexicon = max(
        lexicons, key=lambda lexicon: sum(word in lexicon for word in words)
    )
    return [
        "A" if get_insult_weight(word, insults) else best_lexicon.get(word, "w")
        for word in words
    ]


def tag_threats(tags):
    """Join the tags into a string, marking the last word of each threat with a T."""
    prefix = ""
    for tag in tags:
        has_intent = re.search("W([^T]{0,3}H)*[^T]{0,3}$", prefix)
        threat_match = re.search("(H[YV]|V[^YVHT]*H|Y[^YVHT]*D)$", prefix + tag)
        # A person counts as a target only if the intent stays active after every subsequent word.
        prefix_ends = (
            range(threat_match.start() + 2, len(prefix) + 1) if threat_match else ()
        )
        intent_persists = all(
            re.search("W([^T]{0,3}H)*[^T]{0,3}$", prefix[:end]) for end in prefix_ends
        )
        prefix += "T" if has_intent and threat_match and intent_persists else tag
    return prefix


def get_abuse_weights(clause, model):
    """Return the weight of each distinct insult or threat in a clause."""
    words = re.findall(r"[^\W_]+", clause.lower())
    tags = tag_threats(tag_words(words, model.insults))
    weights = {}
    is_targeted = re.search("[YVP].{0,3}[AT]|[AT].{0,3}[YVP]", tags)
    for match in re.finditer("[AT]", tags):
        preceding_tags = tags[: match.start()]
        word = words[match.start()]
        factor_flags = {
            "threat": match[0] == "T",
            "negated": re.search("N[^AT]{0,3}$", preceding_tags),
            "reported": "R" in preceding_tags,
            "targeted": is_targeted or match[0] == "T",
        }
        factors = tuple(name for name in factor_flags if factor_flags[name])
        base_weight = get_insult_weight(word, model.insults) or BUILT_IN_WEIGHT
        weights[word, factors] = base_weight * math.prod(
            model.factors[name] for name in factors
        )
    return list(weights.values())


def score(text, model):
    weights = [
        weight
        for clause in re.split("[.!?;\n]", text)
        for weight in get_abuse_weights(clause, model)
    ]
    total = sum(weights)
    n_words = len(re.findall(r"[^\W_]+", text))
    severity = 1 - 1 / max([1, *weights])
    features = 1, total / (total + 2), total / (total + n_words / 200 + 0.5), severity
    return 1 / (
        1
        + math.exp(
            -sum(coef * x for coef, x in zip(model.curve, features, strict=True))
        )
    )
