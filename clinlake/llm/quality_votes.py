"""Quality filter by weak supervision: rules vote or abstain, and their error rates are estimated."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.staging import staged
from clinlake.llm.text_words import words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER, LOWER, PUNCTUATION = (c.encode() for c in (string.ascii_uppercase, string.ascii_lowercase, string.punctuation))

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_distinct_words", "n_upper", "n_lower", "n_punctuation")


def text_features(text: str | Column) -> Column:
    """A struct of FEATURES: counts over the whole text, all 0 for a null or empty one."""
    @F.pandas_udf(", ".join(f"{name} long" for name in FEATURES))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_features(text or "") for text in texts], columns=FEATURES, dtype="int64")
    return count(text)


def _features(text: str) -> tuple[int, ...]:
    own, utf8 = words(text), text.encode("utf-8", "replace")
    lines = [line for line in utf8.split(b"\n") if line.strip()]
    return (len(own), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(own), len(lines), len(set(own)),
            *[len(utf8) - len(utf8.translate(None, kind)) for kind in (UPPER, LOWER, PUNCTUATION)])


def repeated_words(own: list[bytes], window: int = 3) -> int:
    """How many words lie in a ``window``-word sequence that the text holds twice or more."""
    if len(own) <= window:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(word, len(codes)) for word in own), np.int64, len(own))
    places = len(own) - window + 1
    sequence = ids[:places]
    for k in range(1, window):  # renumbered at each step, so the products stay small
        _, sequence = np.unique(sequence * len(codes) + ids[k:k + places], return_inverse=True)
    repeated = np.bincount(sequence)[sequence] > 1
    covered = np.zeros(len(own), dtype=bool)
    for k in range(window):
        covered[k:k + places] |= repeated
    return int(covered.sum())


def quality_rules() -> dict[str, Column]:
    """The votes: true for good, false for poor, null to abstain (always for a text without words).

    A rule whose measure the text doesn't have, as the share of capitals where
    no letter is from A to Z, abstains too.

    Each common kind of junk should meet two rules or more, since agreement
    between rules is all that tells a reliable one from an unreliable one.
    """
    per_word = {name: F.try_divide(name, "n_words") for name in FEATURES}
    upper = F.try_divide("n_upper", F.col("n_upper") + F.col("n_lower"))

    def vote(value: Column, good: Column, poor: Column) -> Column:
        return F.when(value.isNull(), None).when(good, True).when(poor, False)

    length, repeats = per_word["word_chars"], per_word["n_repeat_words"]
    symbols = per_word["n_symbols"]
    duplicates = F.try_divide("n_dup_lines", "n_lines")
    punctuation = F.try_divide("n_punctuation", "word_chars")
    # The share of distinct words falls with a text's length, the ratio of the logarithms hardly does.
    variety = F.try_divide(F.ln("n_distinct_words"), F.ln("n_words"))
    rules = {
        "symbols": vote(symbols, symbols < 0.05, symbols > 0.15),
        "punctuation": vote(punctuation, punctuation < 0.08, punctuation > 0.12),
        "word_length": vote(length, length.between(3.5, 9), ~length.between(2.5, 14)),
        "repeats": vote(repeats, repeats < 0.2, repeats > 0.5),
        "duplicate_lines": vote(duplicates, duplicates < 0.1, duplicates > 0.4),
        "capitals": vote(upper, upper < 0.2, upper > 0.5),
        "variety": vote(variety, variety > 0.75, variety < 0.5),
    }
    return {name: F.when(F.col("n_words") > 0, rule) for name, rule in rules.items()}


def good_log_odds(voted: DataFrame, rules: list[str], rounds: int = 50) -> Column:
    """Log odds of good quality as a sum over the columns ``rules``, fitted by expectation-maximisation.

    The unknown quality of a row is the hidden class; each rule has one error
    rate for good and one for poor rows, and abstaining says nothing.  Only
    the counts of the distinct vote patterns, at most 3 ** len(rules), reach
    the driver.  The first guess is that a row with any vote against it is
    poor.  Imaginary votes, one each way for poor rows and nine to one for
    good rows, keep the rates off 0 and 1 and settle the case of no rows.
    """
    assert len(rules) <= 9, "the vote patterns must stay few"
    counted = voted.groupBy(*rules).count().toPandas().sort_values(rules, na_position="last")
    votes = counted[rules].astype(object).apply(lambda c: c.map({True: 1.0, False: 0.0})).to_numpy(dtype=float)
    n = counted["count"].to_numpy(dtype=float)
    says_good, says_poor = votes == 1, votes == 0
    good = np.where(says_poor.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([n * (1 - good), n * good])
        prior = (weights.sum(axis=1) + 1) / (n.sum() + 2)
        ups, downs = weights @ says_good, weights @ says_poor  # of poor rows, then of good rows
        up = (ups + [[1], [9]]) / (ups + downs + [[2], [10]])
        for_good, for_poor = np.log(up[1] / up[0]), np.log((1 - up[1]) / (1 - up[0]))
        start = np.log(prior[1] / prior[0])
        good = 1 / (1 + np.exp(-np.clip(start + says_good @ for_good + says_poor @ for_poor, -500, 500)))
    odds = F.lit(float(start))
    for rule, yes, no in zip(rules, for_good, for_poor, strict=True):
        odds += F.when(F.col(rule), float(yes)).when(~F.col(rule), float(no)).otherwise(0.0)
    return odds


def judged(features: DataFrame) -> DataFrame:
    """Add base_failed, p_good and kept to rows that have the text features.

    Texts of under 50 words, or with over half their words in repeated
    three-word sequences, fail outright; the rest are kept if good quality is
    at least as likely as poor, given the votes.
    """
    rules = quality_rules()
    names = [f"votes_{name}" for name in rules]
    voted = features.select("*", *[rule.alias(name) for name, rule in zip(names, rules.values(), strict=True)])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    p_good = 1 / (1 + F.exp(-good_log_odds(voted, names)))
    return voted.select("*", failed.alias("base_failed"), p_good.alias("p_good"),
                        (~failed & (p_good >= 0.5)).alias("kept"))


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text passes; all their columns stay, whatever their names.

    A null, empty or short text (under 50 words) never passes, rows that
    repeat are judged one by one, and an empty table gives an empty one.
    """
    whole = staged(documents.select(F.struct(*documents.columns).alias("row"), text_features("text").alias("f")), "features")
    return judged(whole.select("row", "f.*")).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, votes and verdict for every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    features = staged(documents.select("doc_id", text_features("text").alias("f")), "features").select("doc_id", "f.*")
    return judged(features).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                   "base_failed", "kept", "p_good")
