"""Quality rules kept as a ledger: measure each text once, and decide as often as needed.

The ledger holds each document's measurements and one bit for every rule that it fails. A policy is a
named, unchanging set of rules, so applying one is a bitwise AND, and finding what each rule costs is
an aggregation over bit patterns. Neither reads a text again. Only DataFrame functions are used, and
building the ledger needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from leadline.llm.text import WORD_PATTERN, bind_once, select_id_and_text

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A SQL condition on the measurements under which a text fails. A rule keeps its bit for good."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        """The number in which only this rule's bit is set."""
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. To change them, add a version."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The bits of all its rules."""
        return sum({rule.mask for rule in self.rules})

    def failures(self) -> Column:
        """Those of a ledger row's failure bits that this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
)

BASE_POLICY = Policy("v1", RULES[:2])
"""Length and repetition only."""

PROSE_POLICY = Policy("v2", RULES[:7])
"""Also turns away menus, tables, markup and shouting."""


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Give each `doc_id` its measurements and `failure_bits`. Store the result, then apply policies.

    The measurements are `n_words`; `word_chars`, the code points in words; among those `n_symbols`,
    `n_letters` and `n_capitals`; `n_lines` with a word, and the `n_dup_lines` of them that equal an
    earlier one; and `n_repeat_words`, the words inside any three-word window that comes twice or more.

    A null or empty text measures 0 throughout. Texts of any length count whole, in n log n time.
    Every row is measured on its own, repeated ones and those with a null `doc_id` too. Other columns
    are ignored, and an empty table gives an empty result.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError(f"each rule needs a bit of its own from 0 to 62, not {bits}")
    # As the output of a generator, a measurement is not computed again by each rule that uses it.
    measured = select_id_and_text(docs).select(
        "doc_id", inline(array(_compute_text_metrics(col("text"))))
    )
    failures = (f"if({rule.fails_if}, {rule.mask}L, 0L)" for rule in rules)
    return measured.withColumn("failure_bits", expr(" | ".join(["0L", *failures])))


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Add the `policy` version, the names of its `failed_rules`, and whether the document is `kept`."""
    names = [
        when(col("failure_bits").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*names).cast("array<string>")),
            "kept": policy.failures() == 0,
        }
    )


def compute_ablations(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """One row per `policy` and `rule`, saying what leaving that rule out would change.

    `failed_docs` fail the rule. `regained_docs` and their `regained_words` fail no other rule of the
    policy, and would join its `kept_docs`. An empty ledger gives an empty result.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    cases = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            policy.failures().alias("enforced"),
            lit(rule.mask).cast("long").alias("own"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        patterns.select("docs", "words", inline(array(*cases)))
        .groupBy("policy", "rule")
        .agg(
            expr("sum(if(enforced & own != 0, docs, 0)) as failed_docs"),
            expr("sum(if(enforced = own, docs, 0)) as regained_docs"),
            expr("sum(if(enforced = own, words, 0)) as regained_words"),
            expr("sum(if(enforced = 0, docs, 0)) as kept_docs"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def measure(words: Column, lines: Column, letters: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_matching_chars(text, _SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": length(letters),
            "n_capitals": _count_matching_chars(letters, r"\p{Lu}+"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def of_words(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        letters = regexp_replace(concat_ws("", words), r"\P{L}+", "")
        return bind_once(
            lines,
            lambda lines: bind_once(
                letters, lambda letters: measure(words, lines, letters)
            ),
        )

    return bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), of_words)


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones are neighbours, and count the places that those cover."""
    count = size(words) - (_WINDOW_WORDS - 1)

    def window(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(get(words, start + step) for step in range(_WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def covered(in_order: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return own["phrase"].isin(
                *(get(in_order, place + step)["phrase"] for step in (-1, 1))
            )

        starts = F.filter(in_order, has_twin)["start"]
        places = transform(
            starts, lambda start: sequence(start, start + (_WINDOW_WORDS - 1))
        )
        return size(array_distinct(flatten(places)))

    windows = transform(sequence(lit(0), count - 1), window)
    return when(count > 1, bind_once(sort_array(windows), covered)).otherwise(0)
