import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundwright.llm import expected, queries, workers
from fundwright.llm.quality_rules import (
    PROSE_RULES,
    RuleCascade,
    CascadeStep,
    fit_cascade,
    order_rules,
)
from fundwright.llm.text_measures import TextMeasures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_sql,
    with_edge_case_columns,
    words,
)
from tests.support import assert_tables_equal, rows


def measure_by_hand(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for j in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lettered_words": sum(
            bool(re.search(r"[A-Za-z]|[^\x00-\x7f]", word)) for word in tokens
        ),
        "n_lines": len(lines),
        "n_bullet_lines": sum(line.lstrip(" \t")[0] in "-*•" for line in lines),
        "n_ellipsis_lines": sum(
            line.rstrip(" \t\r").endswith(("...", "…")) for line in lines
        ),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


@pytest.mark.parametrize("slice_bytes", [5, 2**20])
def test_measures_match_reference_implementation(monkeypatch, slice_bytes):
    monkeypatch.setattr(workers, "SLICE_BYTES", slice_bytes)
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "A ",
        "b\n",
        "b\n",
        "\n",
        "\r",
        "\t",
        "é",
        "7",
        "#",
        "- ",
        "•",
        "...",
        "…",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts = ["", *texts, *EDGE_CASE_TEXTS[1:], ""]
    for batch in (texts, [], ["one"], [" "]):
        measures, reference = TextMeasures(pa.array(batch, pa.string())), list(
            map(measure_by_hand, batch)
        )
        for name in measure_by_hand(""):
            assert getattr(measures, name).tolist() == [
                row[name] for row in reference
            ], name


def test_each_rule_rejects_only_its_target_defect():
    rng = random.Random(2)
    lines = [" ".join(words(rng, 8)) for _ in range(20)]
    failing_texts = {
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines * 2),
        "word_length": " ".join(word * 5 for word in words(rng, 80)),
        "symbols": " #".join(words(rng, 80)),
        "few_letters": " ".join(str(rng.randrange(10**5)) for _ in range(80)),
        "repeated_lines": "\nhome\n".join(lines),
        "bullet_lines": "".join(f"- {line}\n" for line in lines),
        "ellipsis_lines": "…\n".join(lines),
    }
    measures = TextMeasures(
        pa.array([*failing_texts.values(), generate_prose(rng, 30)])
    )
    rejected = {
        name: list(np.flatnonzero(rule(measures))) for name, rule in PROSE_RULES.items()
    }
    assert rejected == {name: [index] for index, name in enumerate(failing_texts)}


def test_cascade_short_circuits_on_rejected_texts():
    batch_sizes = []

    def make_rule(limit):
        return (
            lambda measures: batch_sizes.append(len(measures.texts))
            or measures.n_words < limit
        )

    cascade = RuleCascade(
        tuple(
            CascadeStep(str(limit), make_rule(limit), 0, 0) for limit in (2, 4, 9, 10)
        )
    )
    passed = cascade.steps_passed(
        TextMeasures(pa.array(["a b c d", "a", "a b", "a b c d e"]))
    )
    assert passed.tolist() == [2, 0, 1, 2] and batch_sizes == [4, 3, 2, 0]


def test_selectivity_excludes_rows_rejected_by_earlier_rules():
    rules = dict.fromkeys(["idle", "twin", "strict", "costly"])
    rejections = np.array([[0, 1, 1, 0], [0, 0, 0, 1], [0, 0, 0, 0]], bool)
    steps = order_rules(
        rules, rejections, np.array([50, 10, 40]), np.array([1, 3, 2, 50])
    )
    assert [(step.name, step.selectivity) for step in steps] == [
        ("strict", 0.5),
        ("costly", 0.2),
        ("idle", 0),
        ("twin", 0),
    ]


def test_sample_profiling_orders_fast_rule_before_slow_rule():
    rules = {
        "slow": lambda m: m.n_words < 9 + 0 * sum(range(3_000_000)),
        "fast": lambda m: m.n_words < 5,
    }
    df = documents((n, "word " * (n % 10)) for n in range(2000))
    fast, slow = fit_cascade(df, rules, sample_size=500).steps
    assert (fast.name, slow.name) == ("fast", "slow") and slow.seconds > fast.seconds
    assert (fast.selectivity, slow.selectivity) == pytest.approx((0.5, 0.8), abs=0.1)


def test_edge_case_rows_are_filtered_independently_and_columns_preserved():
    clean_text = " ".join(f"word{n}" for n in range(400_000))
    bad_suffix_text = f"{clean_text} {'again ' * 500_000}"
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, clean_text),
        (20, clean_text),
        (None, clean_text),
        (21, bad_suffix_text),
    ]
    df = with_edge_case_columns(documents(records))
    valid_df = fit_cascade(df).keep(df)
    assert valid_df.columns == df.columns and rows(valid_df.select("doc_id")) == [
        (None,),
        (20,),
        (20,),
    ]

    unfitted = fit_cascade(documents([]), reported=["n_words"])
    assert [step.name for step in unfitted.steps] == list(PROSE_RULES)
    assert unfitted.keep(documents([])).isEmpty()
    assert tuple(documents([(1, None)]).select(unfitted.judge()).first()[0]) == (
        0,
        "too_short",
    )


def test_rule_verdicts_query_matches_reference_sql(spark, data_folder):
    expected_table = run_sql(data_folder, expected.load_statement("rule_verdicts"))
    assert_tables_equal(queries.rule_verdicts(spark, data_folder), expected_table)
