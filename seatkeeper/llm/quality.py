"""Quality filtering by weak supervision, using only Spark's built-in functions.

Each labeling rule votes good, votes bad, or abstains. Without ground-truth labels, expectation-maximization uses
the agreement between votes to estimate each rule's accuracy on good and bad documents (Dawid and Skene, 1979).
Documents are filtered on their posterior probability of being good, so one unreliable rule cannot reject them alone.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from seatkeeper.llm.columns import (
    WORD_PATTERN,
    pack_passthrough_columns,
    doc_key,
    let,
    unpack_passthrough_columns,
    text_or_empty,
)
from seatkeeper.operators.scratch import stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GOOD, ABSTAIN, BAD = 1, 0, -1
# The model is fitted on counts per vote pattern. This limit caps the number of patterns at 3^12 = 531,441.
MAX_RULES = 12


class LabelingRule(NamedTuple):
    """Two SQL predicates on the columns of `text_counts`. The rule abstains if neither is true."""

    good: str
    bad: str


RULES = {
    "symbols": LabelingRule("n_symbols <= 0.02 * n_words", "n_symbols > 0.2 * n_words"),
    "capitals": LabelingRule(
        "n_capitals <= 0.15 * word_chars", "n_capitals > 0.5 * word_chars"
    ),
    "exclamations": LabelingRule(
        "n_exclamations <= 0.03 * n_words", "n_exclamations > 0.25 * n_words"
    ),
    "letters": LabelingRule(
        "n_other_chars <= 0.08 * word_chars", "n_other_chars > 0.25 * word_chars"
    ),
    "real_words": LabelingRule(
        "n_letterless_words <= 0.05 * n_words", "n_letterless_words > 0.2 * n_words"
    ),
    "word_length": LabelingRule(
        "word_chars between 3 * n_words and 8 * n_words", "word_chars > 12 * n_words"
    ),
    "variety": LabelingRule(
        "n_distinct_words >= pow(n_words, 0.85)", "n_distinct_words < pow(n_words, 0.7)"
    ),
    "stutter": LabelingRule(
        "n_stutters <= 0.03 * n_words", "n_stutters > 0.2 * n_words"
    ),
    "repeated_lines": LabelingRule(
        "n_lines >= 3 and n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"
    ),
    "repeated_passages": LabelingRule(
        "n_repeat_words <= 0.05 * n_words", "n_repeat_words > 0.3 * n_words"
    ),
}


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio of good to bad, or 0 if the rule is no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        return math.log(
            self.on_good / (1 - self.on_bad)
            if vote == GOOD
            else (1 - self.on_good) / self.on_bad
        )


# Model priors, and their weight as a pseudo-count of documents.
PRIOR_ACCURACY = RuleAccuracy(0.99, 0.3)
PRIOR_GOOD_SHARE = 0.8
PRIOR_WEIGHT = 4
# An accuracy of 1 is a fixed point of EM: the rule's own errors would be attributed to bad documents.
MAX_ACCURACY = 0.99


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and the accuracy of each rule, in vote order."""

    good_share: float
    accuracies: Sequence[RuleAccuracy]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_likelihood_ratio = sum(
            accuracy.evidence(vote) for accuracy, vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds - log_likelihood_ratio))

    def probability_column(self, votes: Column) -> Column:
        """Return `probability` as a Spark expression over a column of vote arrays."""
        log_likelihood_ratio = sum(
            array(*(lit(accuracy.evidence(vote)) for vote in (BAD, ABSTAIN, GOOD)))[
                votes[rule_index] - BAD
            ]
            for rule_index, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-self._prior_log_odds - log_likelihood_ratio))

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 500
) -> LabelModel:
    """Fit a model by EM on document counts per vote pattern, initially treating patterns with no BAD vote as good."""
    posteriors = {votes: float(BAD not in votes) for votes in sorted(pattern_counts)}
    for _ in range(max_steps):
        model = _estimate_label_model(pattern_counts, posteriors, n_rules)
        previous, posteriors = posteriors, {
            votes: model.probability(votes) for votes in posteriors
        }
        if all(abs(posteriors[votes] - previous[votes]) < 1e-7 for votes in posteriors):
            break
    return model


def _estimate_label_model(
    pattern_counts: Mapping[tuple, int], posteriors: Mapping[tuple, float], n_rules: int
) -> LabelModel:
    good_counts = {
        votes: pattern_counts[votes] * posterior
        for votes, posterior in posteriors.items()
    }
    bad_counts = {votes: pattern_counts[votes] - n for votes, n in good_counts.items()}

    def smooth_rate(count: float, total: float, prior: float) -> float:
        return min(
            (count + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT), MAX_ACCURACY
        )

    def estimate_accuracy(
        counts: Mapping[tuple, float], rule: int, label: int, prior: float
    ) -> float:
        n_correct = sum(n for votes, n in counts.items() if votes[rule] == label)
        return smooth_rate(
            n_correct,
            sum(n for votes, n in counts.items() if votes[rule] != ABSTAIN),
            prior,
        )

    accuracies = [
        RuleAccuracy(
            estimate_accuracy(good_counts, rule, GOOD, PRIOR_ACCURACY.on_good),
            estimate_accuracy(bad_counts, rule, BAD, PRIOR_ACCURACY.on_bad),
        )
        for rule in range(n_rules)
    ]
    return LabelModel(
        smooth_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), PRIOR_GOOD_SHARE
        ),
        accuracies,
    )


class QualityAssessment(NamedTuple):
    """The scored documents and the estimated accuracy of each rule."""

    documents: DataFrame
    accuracies: dict[str, RuleAccuracy]


def assess_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, LabelingRule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] | None = None,
) -> QualityAssessment:
    """Score every row, passing through all input columns, or only those in `carry`.

    Adds the `REPORTED_COUNTS`, `objections` (the names of the rules that voted BAD), `quality` (the posterior
    probability), `base_failed` and `kept`. A document fails the base check, and is always rejected, if it has under
    20 words (including null or empty text) or over 30% of its words are in repeated passages. All rules abstain on
    documents under 20 words. The model is fitted on all other rows, including duplicates.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    too_short = col("n_words") < MIN_WORDS
    counts = stored(
        docs.select(
            pack_passthrough_columns(docs, carry),
            inline(array(text_counts(text_or_empty()))),
        )
    ).rows
    vote_exprs = (
        when(too_short, ABSTAIN)
        .when(expr(rule.bad), BAD)
        .when(expr(rule.good), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules.values()
    )
    with_votes = counts.withColumn("votes", array(*vote_exprs))
    votes = col("votes")
    pattern_counts = with_votes.filter(~too_short).groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(pattern): n for pattern, n in pattern_counts}, len(rules)
    )

    base_failed = too_short | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    quality = model.probability_column(votes)
    scored = unpack_passthrough_columns(
        with_votes,
        **{name: col(name) for name in REPORTED_COUNTS},
        base_failed=base_failed,
        kept=~base_failed & (quality >= min_probability),
        quality=quality,
        objections=array_compact(
            array(*(when(votes[i] == BAD, name) for i, name in enumerate(rules)))
        ),
    )
    return QualityAssessment(scored, dict(zip(rules, model.accuracies)))


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their columns unchanged. The texts are not materialized."""
    scored = assess_quality(
        docs.select(doc_key(), "text"), carry=["doc"], **options
    ).documents
    return unpack_passthrough_columns(
        docs.select(doc_key(), pack_passthrough_columns(docs)).join(
            scored.filter("not kept"), "doc", "anti"
        )
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace, and lines on LF."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_other_chars": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_letterless_words": size(words) - regexp_count(text, lit(r"\p{L}\S*")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Most texts have none, so a hash check provides a fast path."""

    def map_ngrams(func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
        return transform(
            starts, lambda start: func(F.slice(words, start, REPEAT_WINDOW), start)
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    n_hashes = size(array_distinct(map_ngrams(lambda ngram, _: xxhash64(ngram))))
    ngrams = map_ngrams(
        lambda ngram, start: struct(
            array_join(ngram, " ").alias("words"), start.alias("start")
        )
    )
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(n_ngrams < 2, 0).when(n_hashes == n_ngrams, 0).otherwise(exact_count)
