"""Quality scoring with weak supervision: rules vote or abstain, and their accuracies are estimated from the corpus.

The text is scanned once, using only column expressions. Expectation-maximisation needs just the frequency of each
vote pattern, which is at most 3 ** len(rules) counts regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.llm.columns import let, text_or_empty
from oreline.scratch import stored

GOOD, ABSTAIN, BAD = 1, 0, -1

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Label model priors, and their weight as a pseudo-count of documents.
PRIOR_GOOD_RATE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_WEIGHT = 20

MAX_ITERATIONS = 200
TOLERANCE = 1e-7


@dataclass(frozen=True)
class Rule:
    """A labelling rule on a SQL expression over the signals: good if <= ``good_to``, bad if >= ``bad_from``.

    The rule abstains when the value is between the thresholds or null.
    """

    name: str
    measure: str
    good_to: float
    bad_from: float

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        metric = F.expr(self.measure)
        return (
            F.when(metric <= self.good_to, GOOD)
            .when(metric >= self.bad_from, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 3.0, 4.0),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.03, 0.1),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", 0.12, 0.25),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.15, 0.4),
    Rule("letterless_words", "try_divide(n_letterless_words, n_words)", 0.1, 0.25),
    Rule("odd_word_ends", "try_divide(n_odd_ends, n_words)", 0.05, 0.2),
    Rule("duplicate_lines", "if(n_lines > 2, n_dup_lines / n_lines, null)", 0.15, 0.4),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.25, 0.45),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit by expectation-maximisation on document counts per vote pattern. No labels are required."""
        model = cls(
            PRIOR_GOOD_RATE,
            (PRIOR_ACCURACY_ON_GOOD,) * n_rules,
            (PRIOR_ACCURACY_ON_BAD,) * n_rules,
        )
        for _ in range(MAX_ITERATIONS):
            previous = model
            model = model._improved(pattern_counts)
            if math.dist(previous._parameters(), model._parameters()) < TOLERANCE:
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_idx, log_ratios in enumerate(self._evidence()):
            log_odds += F.lit([log_ratios[BAD], log_ratios[ABSTAIN], log_ratios[GOOD]])[
                votes[rule_idx] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        log_ratios = self._evidence()
        good_counts, bad_counts = (
            [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in log_ratios]
            for _ in range(2)
        )
        n_good = 0.0
        for votes, count in sorted(pattern_counts.items()):
            log_odds = self._prior_log_odds() + sum(
                log_ratios[rule_idx][vote] for rule_idx, vote in enumerate(votes)
            )
            expected_good = count * (1 + math.tanh(log_odds / 2)) / 2
            n_good += expected_good
            for rule_idx, vote in enumerate(votes):
                good_counts[rule_idx][vote] += expected_good
                bad_counts[rule_idx][vote] += count - expected_good
        return LabelModel(
            _smoothed_rate(
                n_good, sum(pattern_counts.values()) - n_good, PRIOR_GOOD_RATE
            ),
            tuple(
                _smoothed_rate(counts[GOOD], counts[BAD], PRIOR_ACCURACY_ON_GOOD)
                for counts in good_counts
            ),
            tuple(
                _smoothed_rate(counts[BAD], counts[GOOD], PRIOR_ACCURACY_ON_BAD)
                for counts in bad_counts
            ),
        )

    def _evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio for each rule and vote, clamped to 0 for rules worse than chance."""
        return [
            {
                GOOD: max(math.log(tpr / (1 - tnr)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - tpr) / tnr), 0.0),
            }
            for tpr, tnr in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + PRIOR_WEIGHT * prior) / (successes + failures + PRIOR_WEIGHT)


def compute_text_signals(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules, computed over the full ``text``. Null is treated as empty.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that duplicate
    an earlier line, and ``n_repeat_words`` the words covered by trigrams that occur more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs_df.select(
        "doc_id", text_or_empty("text").alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_phrases(words),
        "n_lines": F.size(lines),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(
            text, F.lit(r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)")
        ),
        "n_odd_ends": F.regexp_count(
            text, F.lit(r"[#*$%&|<>=~^\\_@+!?](?<![^!?][!?])(?!\S)")
        ),
    }
    return tokenized_df.select(
        "doc_id", *(signal.cast("long").alias(name) for name, signal in signals.items())
    )


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent; each pair yields its six word positions."""
    n_trigrams = F.size(words) - 2
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", start=1)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted_words, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def get_match_positions(left: Column, right: Column) -> Column:
        is_match = (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )
        return F.when(
            is_match,
            F.array(
                *(
                    trigram["at"] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    def count_repeated_words(sorted_trigrams: Column) -> Column:
        matches = F.zip_with(
            sorted_trigrams,
            F.slice(sorted_trigrams, 2, F.size(sorted_trigrams)),
            get_match_positions,
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.filter(matches, lambda positions: positions.isNotNull()))
            )
        )

    return F.when(n_trigrams > 1, let(trigrams, count_repeated_words)).otherwise(0)


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` of all rows."""
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    return LabelModel.fit(pattern_counts, n_rules)


def score_by_rules(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_signals`` columns plus the rule ``votes``, ``quality_probability`` and ``kept`` flag.

    A document can fail a rule and still be kept. Only ``base_failed`` is a hard filter: fewer than 50 words (including
    null or empty text), or more than half of them in repeated trigrams. Each input row is returned once and counts once
    in the fit, including duplicates and null ids. Other columns are ignored; empty input returns an empty DataFrame.
    """
    votes_df = stored(compute_text_signals(docs_df), "signals").withColumn(
        "votes", F.array(*(r.vote() for r in rules))
    )
    model = fit_label_model(votes_df, len(rules))
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {
            "base_failed": failed,
            "quality_probability": model.probability(F.col("votes")),
        }
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )
