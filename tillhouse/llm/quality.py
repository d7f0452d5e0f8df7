"""Filter documents by quality using weak supervision. Uses only built-in expressions.

No single rule determines the outcome. Each rule votes or abstains, ``label_model`` estimates its accuracy from the
whole corpus, and a document is kept if it is likely to be good. A numeric table that fails one rule is therefore kept,
while junk that fails three is dropped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import unpack_row, pack_row
from tillhouse.llm.expressions import (
    WHITESPACE_CHARS,
    is_not_blank,
    indices,
    let,
    null_to_empty,
    split_words,
)
from tillhouse.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tillhouse.storage.scratch import materialize

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it was for with be have "
    "der die das und den von zu mit ist nicht ein eine "
    "de la le les et des un une du que est "
    "el los las y en del por con no"
).split()

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum scumbag stupid trash vermin worthless"
).split()

REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

Rule = Callable[[Column], Column]
"""A labelling function that maps the ``text_signals`` struct to a vote."""


def vote(is_bad: Column, is_good: Column) -> Column:
    """Return ``BAD`` if ``is_bad``, else ``GOOD`` if ``is_good``, else ``ABSTAIN``."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def make_ratio_rule(
    numerator: str, denominator: str, good_threshold: float, bad_threshold: float
) -> Rule:
    """Build a rule on a ratio where lower is better. It abstains between the thresholds or on a zero denominator."""

    def rule(signals: Column) -> Column:
        ratio = F.try_divide(signals[numerator], signals[denominator])
        return vote(ratio > bad_threshold, ratio <= good_threshold)

    return rule


def _word_length_rule(signals: Column) -> Column:
    mean_length = F.try_divide(signals.word_chars, signals.n_words)
    return vote(~mean_length.between(3, 10), mean_length.between(3.5, 7))


RULES: Mapping[str, Rule] = {
    "length": lambda signals: vote(signals.n_words < MIN_WORDS, signals.n_words >= 50),
    "word_length": _word_length_rule,
    "stop_words": lambda signals: vote(
        (signals.n_words >= 50) & (signals.n_stop_words < 2), signals.n_stop_words >= 2
    ),
    "symbols": make_ratio_rule("n_symbols", "n_words", 0.02, 0.1),
    "punctuation": make_ratio_rule("n_punctuation", "word_chars", 0.07, 0.11),
    "punctuation_runs": make_ratio_rule("n_punctuation_runs", "n_words", 0.01, 0.05),
    "letterless_words": make_ratio_rule("n_letterless_words", "n_words", 0.1, 0.25),
    "capitals": make_ratio_rule("n_capitals", "word_chars", 0.15, 0.4),
    "unfinished_lines": make_ratio_rule("n_unfinished_lines", "n_lines", 0.1, 0.7),
    "repeated_lines": make_ratio_rule("n_dup_lines", "n_lines", 0.1, 0.3),
    "repeated_phrases": make_ratio_rule("n_repeat_words", "n_words", 0.1, 0.2),
    "insults": lambda signals: vote(signals.n_insults > 0, signals.n_insults == 0),
}


@dataclass(frozen=True)
class Assessment:
    """The scored rows and the label model fitted to them. The model's accuracies are in rule order."""

    rows: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
    text: Column | str = "text",
    carried: list[str] | None = None,
) -> Assessment:
    """Score the quality of each row's full text.

    The result passes through the ``carried`` columns (all by default, which copies the texts to scratch) and adds:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``: see ``text_signals``;
    - ``base_failed``: the text has fewer than ten words, or over 20% of them are in repeated phrases;
    - ``kept``: not ``base_failed``, and the probability of being good is at least ``min_probability``;
    - ``quality``: that probability; and ``objections``: the names of the rules that voted ``BAD``;
    - ``abusive``: the text contains one of the ``INSULTS``. This is only one vote, so fluent abuse is flagged but kept.

    Null text is treated as empty and therefore fails. Each row is scored and counted individually, regardless of its
    id or any duplicates. Empty input returns an empty result and the model's prior.
    """
    packed_row = pack_row() if carried is None else F.struct(*carried).alias("row")
    signals_df, model, result_columns = _assess(
        docs, packed_row, text, rules, min_probability
    )
    return Assessment(unpack_row(signals_df, **result_columns), model)


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    signals_df, _, result_columns = _assess(
        docs, pack_row(), "text", rules, min_probability
    )
    return unpack_row(signals_df.filter(result_columns["kept"]))


def text_signals(text: Column | str) -> Column:
    """Return a struct of the counts that the rules vote on. Words are split on ASCII whitespace.

    The fields include ``word_chars``, the code points in words; ``n_symbols``, the characters from ``#*$%&|<>``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by a
    5-gram that occurs more than once in the text.
    """
    text = null_to_empty(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_stop_words": F.size(F.array_intersect(words, F.lit(STOP_WORDS))),
            "n_insults": F.size(F.filter(words, _is_insult)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_unfinished_lines": F.size(F.filter(lines, _is_unfinished)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_punctuation": count_matches(r"\p{Punct}"),
            "n_punctuation_runs": count_matches("[!?#*$%&|<>]{2,}+"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_letterless_words": count_matches(
                rf"[{WHITESPACE_CHARS}][^\p{{L}}{WHITESPACE_CHARS}]++(?!\p{{L}})"
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: is_not_blank(line))
    return let(
        split_words(text),
        lambda words: let(lines, lambda bound_lines: build_signals(words, bound_lines)),
    )


def _assess(
    docs: DataFrame,
    packed_row: Column,
    text: Column | str,
    rules: Mapping[str, Rule],
    min_probability: float,
) -> tuple[DataFrame, LabelModel, dict[str, Column]]:
    signals_df = materialize(
        docs.select(packed_row, text_signals(text).alias("signals"))
    )
    signals, votes = F.col("signals"), F.col("votes")
    signals_df = signals_df.withColumn(
        "votes", F.array(*(rule(signals) for rule in rules.values()))
    )
    model = fit_label_model(signals_df, votes, len(rules))

    base_failed = (signals.n_words < MIN_WORDS) | (
        100 * signals.n_repeat_words > MAX_REPEAT_PERCENT * signals.n_words
    )
    result_columns = {name: signals[name] for name in _REPORTED_SIGNALS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & (model.posterior(votes) >= min_probability),
        "quality": model.posterior(votes),
        "objections": F.filter(
            F.lit(list(rules)), lambda _, rule_index: votes[rule_index] == BAD
        ),
        "abusive": signals.n_insults > 0,
    }
    return signals_df, model, result_columns


def _is_insult(word: Column) -> Column:
    """Match against all case and punctuation variants; one lookup is cheaper than normalizing every word."""
    cases = (str.lower, str.title, str.upper)
    return word.isin(
        [
            case(insult) + suffix
            for insult in INSULTS
            for case in cases
            for suffix in ("", *".,!?")
        ]
    )


def _is_unfinished(line: Column) -> Column:
    return ~F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(*".!?:\"')”»。")


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have none, so a hash set check avoids sorting them."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.phrase == F.get(sorted_ngrams, i - 1).phrase) | (
                ngram.phrase == F.get(sorted_ngrams, i + 1).phrase
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WORDS)),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = F.arrays_zip(
            ngrams.alias("phrase"), indices(F.size(ngrams)).alias("start")
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            let(
                let(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = indices(F.size(words) - (REPEAT_WORDS - 1))
    return let(
        F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *(words[start + n] for n in range(REPEAT_WORDS))
            ),
        ),
        count_repeated_words,
    )
