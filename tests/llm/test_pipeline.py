import re

import pytest

import corpus_pipeline
from purser.llm import queries, unigram
from purser.runtime import staged
from tests.llm.corpora import EDGE_CASE_TEXTS, brute_force_jaccard_components
from tests.llm.test_decontamination import brute_force_overlaps
from tests.support import read_pandas, table

TOKEN_PATTERN = r'(?i)token = "[0-9a-f]{40}"'


@pytest.fixture(scope="module")
def steps(spark, data_dir):
    """Return the input documents followed by the output of each pipeline stage.

    The input includes edge-case rows and a conflicting column name.
    """
    docs_df = queries.table(spark, data_dir, "documents")
    edge_case_rows = [
        (-i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    docs_df = docs_df.union(
        table(spark, docs_df.schema.toDDL(), *edge_case_rows, (None,) * 5)
    ).union(docs_df.limit(20))
    results = [staged(docs_df.selectExpr("*", "'kept' AS row"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], data_dir)))
    return results


def collect_texts(docs_df):
    return dict(docs_df.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(steps):
    assert all(df.dtypes == steps[0].dtypes for df in steps[:-1])


def test_quality_filter_drops_junk_and_keeps_clean_documents(steps, data_dir):
    labels_pdf = read_pandas(data_dir, "labels")
    retained_texts = collect_texts(steps[1])
    assert (
        labels_pdf.query("quality == 1 and toxic == 0")
        .doc_id.isin(retained_texts)
        .all()
    )
    assert labels_pdf.query("quality == 0").doc_id.isin(retained_texts).mean() < 0.05


def test_deduplication_keeps_one_document_per_cluster(steps):
    expected = {
        first_id
        for _, _, first_id in brute_force_jaccard_components(collect_texts(steps[1]))
    }
    assert sorted(row.doc_id for row in steps[2].collect()) == sorted(expected)


def test_decontamination_drops_exactly_the_contaminated_documents(steps, data_dir):
    benchmark_items = read_pandas(data_dir, "benchmark").values
    overlaps = list(
        brute_force_overlaps(collect_texts(steps[2]).items(), benchmark_items)
    )
    clean_ids = {doc_id for doc_id, _, n_hit, _ in overlaps if not n_hit}
    assert set(collect_texts(steps[3])) == clean_ids and len(clean_ids) < len(overlaps)


def test_redaction_changes_only_documents_with_secrets_and_tokens_round_trip(steps):
    before = collect_texts(steps[3])
    after = collect_texts(steps[4])
    ids_with_secrets = {
        doc_id for doc_id, text in before.items() if re.search(TOKEN_PATTERN, text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in before if before[doc_id] != after[doc_id]
    }
    assert steps[4].where("n_chars != length(text)").isEmpty()
    decoded_df = unigram.decode(steps[5], queries.load_piece_model()).withColumnRenamed(
        "decoded", "text"
    )
    assert collect_texts(decoded_df) == after


def test_empty_input_returns_empty_result(spark, data_dir, tmp_path):
    for name in "documents", "labels", "benchmark":
        queries.table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"] and result_df.isEmpty()
    )
