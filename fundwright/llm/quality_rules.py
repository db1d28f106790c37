"""Rule-based quality filtering with a cascade that short-circuits at the first failed rule.

All rules are profiled on a sample and then ordered by rejections per second, so that cheap,
selective rules remove most low-quality texts before the expensive rules run. The order never
affects which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import to_list_array
from fundwright.llm.text_measures import TextMeasures
from fundwright.llm.workers import map_texts

# A rule returns a boolean mask over a batch of texts, where True means rejected.
Rule = Callable[[TextMeasures], np.ndarray]

BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
}
# Thresholds follow the Gopher paper (Rae et al., 2021), excluding its English-only rules.
PROSE_RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "word_length": lambda m: (m.word_chars < 3 * m.n_words)
    | (m.word_chars > 10 * m.n_words),
    "symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "few_letters": lambda m: 100 * m.n_lettered_words < 80 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "ellipsis_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
}

# Avoids division by zero, since the cheapest rules run faster than the timer resolution.
_MIN_SECONDS = 1e-12


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its `seconds` per sampled text, and its rejection rate on texts that reach it."""

    name: str
    rule: Rule
    seconds: float
    selectivity: float


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order, and the names of the `TextMeasures` to report for every text."""

    steps: tuple[CascadeStep, ...]
    reported: tuple[str, ...] = ()

    def judge(self, text: Column | str = "text") -> Column:
        """Return a struct of the reported measures and `rejected_by` (null if the text passes).

        `rejected_by` names the first failed rule, so it can differ between fitted cascades. Null
        text is treated as empty, with all measures 0. Rows are evaluated independently, so
        duplicates and other columns have no effect. Long texts are processed in full; repetition
        detection uses about ten times their size in memory.
        """

        def evaluate_texts(texts: pa.Array) -> pa.Array:
            measures = TextMeasures(texts)
            fields = {name: getattr(measures, name) for name in self.reported}
            rule_names = pa.array(
                [*(step.name for step in self.steps), None], pa.string()
            )
            fields["rejected_by"] = rule_names.take(self.steps_passed(measures))
            return pa.record_batch(fields).to_struct_array()

        schema_fields = [
            *(f"{name} long" for name in self.reported),
            "rejected_by string",
        ]
        return map_texts(text, evaluate_texts, ", ".join(schema_fields))

    def keep(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        return documents.filter(self.judge(text).rejected_by.isNull())

    def steps_passed(self, measures: TextMeasures) -> np.ndarray:
        """Count the steps that each text passes. Rejected texts skip all later rules."""
        pass_counts = np.zeros(len(measures.texts), int)
        active = np.arange(len(measures.texts))
        for step in self.steps:
            pass_mask = ~step.rule(measures)
            if not pass_mask.all():
                measures = measures.only(pass_mask)
                active = active[pass_mask]
            pass_counts[active] += 1
        return pass_counts


def fit_cascade(
    documents: DataFrame,
    rules: Mapping[str, Rule] = PROSE_RULES,
    reported: Sequence[str] = (),
    sample_size: int = 2000,
) -> RuleCascade:
    """Order `rules` by profiling them on a sample of column `text`. Empty input keeps their order.

    Args:
        reported: Measures to output for every text. Their cost is excluded from rule timings.
        sample_size: Approximate number of full texts to profile the rules on.
    """
    if not rules:
        raise ValueError("A cascade needs at least one rule")

    def profile_rules(texts: pa.Array) -> pa.Array:
        cached_measures = TextMeasures(texts)
        rejections = []
        seconds = []
        for name in reported:
            getattr(cached_measures, name)
        for rule in rules.values():
            measures = cached_measures.only(np.ones(len(texts), bool))
            start_time = time.thread_time()
            rejections.append(rule(measures))
            seconds.append((time.thread_time() - start_time) / len(texts))
        offsets = np.arange(len(texts) + 1) * len(rules)
        fields = {
            "rejections": to_list_array(np.column_stack(rejections).ravel(), offsets),
            "seconds": to_list_array(np.tile(seconds, len(texts)), offsets),
        }
        return pa.record_batch(fields).to_struct_array()

    sample = documents.sample(min(1.0, sample_size / max(documents.count(), 1)), seed=0)
    profile = map_texts(
        "text", profile_rules, "rejections array<boolean>, seconds array<double>"
    )
    timings = F.array(*(F.sum(F.col("trial.seconds")[i]) for i in range(len(rules))))
    grouped = sample.select(profile.alias("trial")).groupBy("trial.rejections")
    # Collects one row per combination of failed rules, so the result is bounded by the sample size.
    rejections, counts, seconds = (
        grouped.agg(F.count("*"), timings).toArrow().to_pydict().values()
    )
    mean_seconds = np.reshape(seconds, (-1, len(rules))).sum(axis=0) / max(
        sum(counts), 1
    )
    failed = np.array(rejections, bool).reshape(-1, len(rules))
    return RuleCascade(
        order_rules(rules, failed, np.array(counts), mean_seconds), tuple(reported)
    )


def order_rules(
    rules: Mapping[str, Rule],
    rejections: np.ndarray,
    counts: np.ndarray,
    seconds: np.ndarray,
) -> tuple[CascadeStep, ...]:
    """Greedily order rules by rejections per second among the texts not yet rejected.

    `counts[i]` is the number of texts that fail the rules flagged in row i of `rejections`. A
    rule's rejection rate excludes texts that an earlier rule already rejects.
    """
    named_rules = list(rules.items())
    remaining = list(range(len(rules)))
    steps = []
    while remaining:
        rates = counts @ rejections / max(counts.sum(), 1)
        best = remaining.pop(
            np.argmax((rates / np.maximum(seconds, _MIN_SECONDS))[remaining])
        )
        steps.append(
            CascadeStep(*named_rules[best], float(seconds[best]), float(rates[best]))
        )
        counts = counts * ~rejections[:, best]
    return tuple(steps)
