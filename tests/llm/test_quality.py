import random

import numpy as np
import pytest

from purser.llm import queries
from purser.llm.ordinal import SparseRows, fit_cumulative_link
from purser.llm.quality import QualityModel
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, table, values

RATINGS_SCHEMA = "doc_id long, grade long"
GRADES = (1, 3, 5)


def made_up(seed):
    """Generate uppercase junk, prose with a fake toxic word, or clean prose, based on `seed % 3`."""
    words = prose(seed, 60 + seed % 40, 300)
    if seed % 3 == 0:
        return [f"{word.upper()}!!" for word in words]
    words += ["grobble"] * 3 * (seed % 3 == 1)
    return random.Random(seed).sample(words, len(words))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [*map(made_up, range(150)), *EDGE_CASE_TEXTS])
    ratings = [(i, GRADES[i % 3]) for i in range(150)] + [
        (0, 5),
        (None, 1),
        (150, None),
        (999, 9),
    ]
    return QualityModel.train(
        with_conflicting_columns(docs_df), table(spark, RATINGS_SCHEMA, *ratings)
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0.0]
    thresholds = [-1.0, 0.2, 2.0]
    levels = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(len(matrix), *np.nonzero(matrix), matrix.ravel())
    fitted = np.concatenate(fit_cumulative_link(features, 3, levels, penalty=0.01))
    assert fitted == pytest.approx(weights + thresholds, abs=0.06)


def test_predicts_grades_of_held_out_texts(spark, model):
    scored_df = model.score(
        documents(spark, map(made_up, range(300, 360))), min_grade=4
    )
    assert list(model.thresholds) == sorted(model.thresholds)
    assert values(scored_df, "expected_grade", "doc_id") == pytest.approx(
        GRADES * 20, abs=0.5
    )
    assert values(scored_df, "tail_probability", "doc_id") == pytest.approx(
        (0, 0, 1) * 20, abs=0.25
    )


def test_edge_case_rows_are_scored_and_selected_unchanged(spark, model):
    clean_text = " ".join(made_up(302))
    rows = [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} " * 3_000),
        (3, None),
        (4, " "),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, *rows)).selectExpr(
        "*", "-1 AS Tail_Probability"
    )
    scored_df = model.score(docs_df, 5).filter("doc_id > 2")
    assert_rows(
        scored_df.select("expected_grade", "tail_probability"), [(1.0, 0.0)] * 2
    )
    assert_rows(model.select(docs_df, 5), docs_df.collect()[:4])
    assert_rows(model.select(docs_df.limit(0), 5), [])


def test_model_save_load_round_trip(spark, model, folder):
    model.save(spark, folder)
    loaded = QualityModel.load(spark, folder)
    assert all(map(np.array_equal, vars(loaded).values(), vars(model).values()))


@pytest.mark.parametrize(("ratings", "expected"), [([], None), ([(0, 2)], 2.0)])
def test_keeps_all_documents_when_trained_on_too_few_grades(spark, ratings, expected):
    docs_df = documents(spark, ["a b", "c"])
    model = QualityModel.train(docs_df, table(spark, RATINGS_SCHEMA, *ratings))
    assert values(model.score(docs_df, 2), "expected_grade") == [expected] * 2
    assert model.select(docs_df, 2).count() == 2


def test_held_out_accuracy_on_labelled_corpus(spark, data_root):
    docs_df, labels_df = (
        queries.table(spark, data_root / "sf0.1", n) for n in ("documents", "labels")
    )
    ratings_df = queries.labels_to_grades(labels_df)
    model = QualityModel.train(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    held_out_df = model.score(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), queries.CLEAN
    )
    retention = held_out_df.selectExpr("grade", "int(tail_probability >= 0.5) AS kept")
    retention = dict(retention.groupBy("grade").avg("kept").collect())
    assert (
        retention[queries.CLEAN] > 0.99
        and retention[queries.JUNK] < 0.03
        and retention[queries.TOXIC] < 0.3
    )
