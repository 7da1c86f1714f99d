"""Tests for typo correction and fuzzy matching. All misspellings are synthetic."""

import difflib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.functions.similarity import Vocabulary
from purser.operators import spelling
from purser.operators.frequencies import count_frequencies
from tests.support import assert_rows, physical_plan, table

WORDS_STRATEGY = st.text("abcé ", max_size=8)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    WORDS_STRATEGY,
    st.lists(WORDS_STRATEGY, max_size=12),
    st.sampled_from([0.3, 0.6, 0.7, 1.0]),
)
def test_indexed_lookup_matches_brute_force_search(value, words, cutoff):
    expected = difflib.get_close_matches(value, words, n=1, cutoff=cutoff) or [None]
    assert Vocabulary(words).closest(value, cutoff)[1] == expected[0]


def test_long_values_are_compared_in_full():
    assert Vocabulary(["ab" * 200]).closest("b" + "ab" * 199, 0.9) == (
        798 / 799,
        "ab" * 200,
    )


def test_correct_typos_handles_cutoff_ties_case_and_nulls(spark):
    sexes = {
        "femal": "female",
        "mael": "male",
        "malxyz": "male",
        "MALE": "MALE",
        None: None,
    }
    ports = {"SS": "S", "s": "s", "CS": "S", "": "", "C": "C"}
    df = table(
        spark, "i int, sex string, `port.code` string", *zip(range(5), sexes, ports)
    )
    vocabularies = {"sex": ["male", "female"], "port.code": ["C", "Q", "S"]}
    expected = list(zip(range(5), sexes.values(), ports.values()))

    corrected_df = spelling.correct_typos(df, vocabularies, 0.6)
    assert_rows(corrected_df, expected)
    assert_rows(spelling.correct_typos(corrected_df, vocabularies, 0.6), expected)


def test_default_cutoff_rejects_weak_match_and_invalid_cutoff_raises(spark):
    df = table(spark, "port string", "SS")
    assert_rows(spelling.correct_typos(df, {"port": ["S"]}), [("SS",)])
    with pytest.raises(ValueError, match="cutoff"):
        spelling.correct_typos(df, {"port": ["S"]}, cutoff=60)


def test_python_udf_runs_only_on_distinct_values(spark, data_dir):
    counts = count_frequencies(
        spark.read.parquet(f"{data_dir}/passengers.parquet"), ["sex"]
    )
    mapping = spelling.build_typo_mapping(counts, {"sex": ["male"]}).filter(
        "status = 'corrected'"
    )
    plan = physical_plan(mapping)
    assert plan.rindex("ArrowEvalPython") < plan.index("HashAggregate")


@pytest.mark.parametrize("shard_bytes", [2**20, 1000])
def test_fuzzy_join_matches_difflib_regardless_of_shard_size(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(spelling, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcDEF", k=rng.randint(2, 7))) for _ in range(300)]
    names = words[:80] + words[:5]
    input_values = words[70:]
    upper_names = [name.upper() for name in names]

    expected = [(None, None, None)]
    for value in input_values:
        best = difflib.get_close_matches(value.upper(), upper_names, n=1, cutoff=0.7)
        expected.append(
            (value, best[0], upper_names.index(best[0]))
            if best
            else (value, None, None)
        )
    lookup_df = table(spark, "id int, name string", *enumerate([*names, None]))
    input_df = table(spark, "typed string", *input_values, None)
    joined_df = spelling.fuzzy_lookup_join(
        input_df, "typed", lookup_df, "name", "id", []
    )
    assert_rows(joined_df.select("typed", "matched_name", "id"), expected)
