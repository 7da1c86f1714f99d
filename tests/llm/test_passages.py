import random
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import bundles, edited_repeats, passages, queries, shared_shingles
from purser.llm.alignment import MAX_GAP, Aligner
from purser.llm.arrays import lengths_to_offsets
from purser.llm.compact_windows import find_wide_nodes
from purser.llm.frames import Workspace
from purser.llm.open_subsequences import UnresolvedSubsequences
from purser.llm.passages import PassageRule, remove_passages, repeated_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lower_words,
    prose,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_pandas, table


def cartesian_tree(values, left, right, min_span):
    if right - left + 1 >= min_span:
        root = min(range(left, right + 1), key=values.__getitem__)
        yield from cartesian_tree(values, left, root - 1, min_span)
        yield left, root, right
        yield from cartesian_tree(values, root + 1, right, min_span)


def count_uncovered_words(words_by_doc, passage_rows):
    """Count, per document, the words in exact 50-word repeats that no passage covers."""
    first_doc_by_hash = {}
    repeated_positions = defaultdict(set)
    for doc_id in sorted(words_by_doc):
        for i in range(len(words_by_doc[doc_id]) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words_by_doc[doc_id][i : i + 50])), doc_id
                )
                < doc_id
            ):
                repeated_positions[doc_id].update(range(i, i + 50))
    assert repeated_positions
    for row in passage_rows:
        repeated_positions[row.doc_id].difference_update(range(row.start, row.end))
    return {
        doc_id: len(uncovered)
        for doc_id, uncovered in repeated_positions.items()
        if uncovered
    }


@given(st.lists(st.integers(1, 10**6), unique=True, max_size=80), st.integers(1, 12))
@settings(deadline=None)
def test_find_wide_nodes_matches_reference_cartesian_tree(values, min_span):
    padded = [0, *values, 0]
    actual = list(zip(*find_wide_nodes(np.array(padded, np.uint32), min_span)))
    assert actual == list(cartesian_tree(padded, 1, len(values), min_span))


def test_finds_exact_and_edited_passages_of_at_least_min_length(spark):
    exact = prose(1, 50)
    short = prose(2, 49)
    near = prose(3, 120)
    texts = [
        prose(10, 30) + exact + prose(11, 40) + short,
        prose(12, 7) + [word.upper() for word in exact],
        short + prose(13, 20_000) + near,
        prose(14, 5)
        + near[:40]
        + ["changed"]
        + near[41:80]
        + near[81:]
        + prose(15, 60),
        prose(16, 80) * 3,
        *EDGE_CASE_TEXTS,
    ]
    passages_df = repeated_passages(with_conflicting_columns(documents(spark, texts)))
    assert_rows(
        passages_df,
        [(1, 7, 57, 0, 30, 80, 1.0), (3, 5, 124, 2, 20_049, 20_169, 106 / 125)],
    )


def test_finds_passage_when_first_document_is_a_partial_match(spark):
    passage = prose(1, 55)
    texts = [prose(2, 30) + passage[3:50]] + [
        prose(i, 9) + passage for i in range(3, 303)
    ]
    expected = [(doc_id, 9, 64, 1, 9, 64, 1.0) for doc_id in range(2, 301)]
    # A few documents also share the word before the passage by chance.
    first_doc_by_word = {}
    for doc_id in range(1, 301):
        if (
            source_id := first_doc_by_word.setdefault(texts[doc_id][8], doc_id)
        ) < doc_id:
            expected.append((doc_id, 8, 64, source_id, 8, 64, 1.0))
    assert_rows(repeated_passages(documents(spark, texts)), expected)


def test_finds_passage_when_both_hubs_contain_its_shingles_in_other_contexts(spark):
    passage = prose(1, 50)

    def scatter_shingles(seed):
        return [
            w
            for i in range(0, 45, 5)
            for w in passage[i : i + 10] + prose(seed + i, 60)
        ]

    texts = [
        scatter_shingles(100),
        prose(2, 9) + passage,
        passage + prose(3, 9),
        scatter_shingles(200),
    ]
    assert_rows(repeated_passages(documents(spark, texts)), [(2, 0, 50, 1, 9, 59, 1.0)])


def test_covers_all_exact_repeats_in_boilerplate_heavy_texts(spark):
    rng = random.Random(0)
    phrases = [prose(seed, 8 + 5 * seed) for seed in range(8)] + [
        ["ha"] * 17,
        ["to", "and"] * 11,
    ]
    words_by_doc = {
        doc_id: [
            word
            for phrase in rng.choices([*phrases, prose(50 + doc_id, 30)], k=8)
            for word in phrase
        ]
        for doc_id in range(80)
    }
    passage_rows = repeated_passages(documents(spark, words_by_doc.values())).collect()
    assert count_uncovered_words(words_by_doc, passage_rows) == {}


def test_edited_repeats_with_frequent_shingles_match_brute_force(spark):
    rng, notices = random.Random(0), []
    for doc_id in range(150):
        notice = prose(1, 70)
        notice[23], notice[46] = f"name{rng.randrange(120)}", f"town{doc_id}"
        notices.append(notice)
    texts = [
        [f"head{doc_id}"] * 9 + words + [f"tail{doc_id}"] * 9
        for doc_id, words in enumerate(notices)
    ]
    shingle_sets = list(map(shingle_set, notices))
    similar_pairs = {
        (doc_id, source_id): jaccard
        for doc_id, doc_shingles in enumerate(shingle_sets)
        for source_id, source_shingles in enumerate(shingle_sets[:doc_id])
        if (
            jaccard := len(doc_shingles & source_shingles)
            / len(doc_shingles | source_shingles)
        )
        >= 0.8
    }
    rows = repeated_passages(documents(spark, texts)).collect()
    assert similar_pairs and {row[:3] for row in rows} == {
        (doc_id, 9, 79) for doc_id, _ in similar_pairs
    }
    assert all(
        row.similarity == similar_pairs[row.doc_id, row.source_doc_id] for row in rows
    )


def test_finds_single_source_among_many_documents_sharing_its_shingles(spark):
    passage = prose(1, 60)
    edited_copy = passage[:30] + ["changed"] + passage[31:]
    texts = [
        passage[:35] + prose(10 + doc_id, 60) + passage[25:] for doc_id in range(200)
    ]
    texts[100], texts[150] = passage, edited_copy
    assert_rows(
        repeated_passages(documents(spark, texts)), [(150, 0, 60, 100, 0, 60, 51 / 61)]
    )


def test_multi_pass_processing_drops_no_candidate_pairs(spark, monkeypatch):
    doc_ids_by_pass = []
    original_filter = edited_repeats._promising

    def spy_filter(pairs_df, *args):
        doc_ids_by_pass.append({row.doc_id for row in pairs_df.collect()})
        return original_filter(pairs_df, *args)

    monkeypatch.setattr(edited_repeats, "_promising", spy_filter)
    monkeypatch.setattr(edited_repeats, "PAIRS_PER_PASS", 30)
    monkeypatch.setattr(edited_repeats, "SHINGLES_PER_PAIR", 10**9)
    texts = []
    for passage in (prose(seed, 60) for seed in range(6)):
        hubs = [
            passage[:35] + prose(10 + len(texts) + i, 60) + passage[25:]
            for i in range(2)
        ]
        texts += hubs[0], passage, passage[:30] + ["changed"] + passage[31:], hubs[1]
    expected = [
        (doc_id + 1, 0, 60, doc_id, 0, 60, 51 / 61) for doc_id in range(1, 24, 4)
    ]
    assert_rows(repeated_passages(documents(spark, texts)), expected)
    first_pass, second_pass = doc_ids_by_pass
    assert first_pass and second_pass and not first_pass & second_pass


def test_does_not_materialize_all_pairs_of_a_near_duplicate_group(spark, monkeypatch):
    staged_pair_counts = []
    original_stage = Workspace.stage

    def spy_stage(workspace, df):
        staged_df = original_stage(workspace, df)
        if "hub" in staged_df.columns:
            staged_pair_counts.append(staged_df.count())
        return staged_df

    def run_with_stage_spy(*args):
        monkeypatch.setattr(Workspace, "stage", spy_stage)
        return edited_repeats.with_edited_repeats(*args)

    monkeypatch.setattr(passages, "with_edited_repeats", run_with_stage_spy)
    notices = [prose(1, 70) for _ in range(400)]
    for doc_id, notice in enumerate(notices):
        notice[23], notice[46] = f"name{doc_id % 20}", f"town{doc_id // 20}"
    passages_df = repeated_passages(documents(spark, notices))
    expected = [(doc_id, 0, 70, 61 / 71) for doc_id in range(1, 400)]
    assert_rows(passages_df.select("doc_id", "start", "end", "similarity"), expected)
    assert max(staged_pair_counts) <= 2 * len(notices)


def test_small_near_duplicate_group_assigns_each_hub_to_one_cohort(spark, monkeypatch):
    hub_ids_by_call = []
    original_search = edited_repeats._searched

    def spy_search(docs_df, hubs_df, *args):
        hub_ids_by_call.append([row.doc_id for row in hubs_df.collect()])
        return original_search(docs_df, hubs_df, *args)

    monkeypatch.setattr(edited_repeats, "_searched", spy_search)
    notices = [prose(1, 70) for _ in range(30)]
    for doc_id, notice in enumerate(notices):
        notice[23], notice[46] = f"name{doc_id % 6}", f"town{doc_id // 6}"
    passages_df = repeated_passages(documents(spark, notices))
    assert_rows(
        passages_df.select("doc_id", "start", "end"),
        [(doc_id, 0, 70) for doc_id in range(1, 30)],
    )
    (hub_ids,) = hub_ids_by_call
    assert hub_ids and len(hub_ids) == len(set(hub_ids))


def test_splitting_skewed_keys_across_tasks_preserves_results(spark, monkeypatch):
    docs_df = documents(
        spark, [replace_random_words(prose(i % 2, 200), i, i % 7) for i in range(30)]
    )
    expected = repeated_passages(docs_df).collect()
    monkeypatch.setattr(passages, "FREQUENT_WINDOWS", 12)
    monkeypatch.setattr(shared_shingles, "FREQUENT_USES", 4)
    assert len(expected) >= 28
    assert_rows(repeated_passages(docs_df), expected)


def test_cohorts_sharing_a_mask_bit_match_only_hubs_containing_their_own_probes():
    def make_shingles(first_key):
        return [
            value
            for position in range(50)
            for value in (position, first_key + position, 2)
        ]

    cohorts = [3, 3 + edited_repeats._MARKS, 5 + 2 * edited_repeats._MARKS]
    docs = {"doc_id": [10, 11, 12], "cohort": cohorts, "probed": [[0], [7], [0]]}
    docs = pa.record_batch(docs | {"shingles": [*map(make_shingles, (-20, 100, -20))]})
    keys = np.concatenate(
        [np.arange(-20, 30), np.arange(100, 150), np.arange(-60, -10)]
    )
    postings = {
        "key": keys,
        "doc_id": np.arange(3).repeat(50),
        "place": np.tile(np.arange(50), 3),
    }
    matches = edited_repeats._match_probe_requests(
        edited_repeats._build_probe_requests(docs), postings, range(2)
    )
    pairs = edited_repeats._find_cohort_hub_pairs(matches, 46).to_pydict()
    assert sorted(zip(pairs["cohort"], pairs["doc_id"])) == list(
        zip(cohorts, (0, 1, 0))
    )


def test_bundle_codec_round_trips_records_with_bounded_row_count():
    codec = bundles.BundleCodec(key="<i8", odd="?")
    for size in 0, 1, 10_000:
        keys = np.arange(size) - 5
        packed = codec.pack({"key": keys, "odd": keys % 2 == 1}, keys % 3)
        records = codec.unpack(packed)
        assert len(packed) <= 8 and sum(packed["size"].to_pylist()) == size
        assert records["key"].tolist() == sorted(keys, key=lambda key: key % 3)
        assert (records["odd"] == records["key"] % 2).all()


POSITION_MAP_STRATEGY = st.dictionaries(
    st.integers(0, 150), st.tuples(*[st.integers(1, 3)] * 2), min_size=1
)


@given(st.lists(POSITION_MAP_STRATEGY, min_size=1, max_size=4), st.integers(1, 60))
@settings(deadline=None)
def test_keeps_hub_when_a_probe_falls_in_a_long_run_of_cohort_shingles(hubs, min_span):
    def is_anchored(hub, bit):
        positions = np.array(sorted(pos for pos in hub if hub[pos][0] & bit))
        runs = np.split(positions, np.flatnonzero(np.diff(positions) > MAX_GAP) + 1)
        return any(
            hub[i][1] & bit and np.ptp(run) + 1 >= min_span for run in runs for i in run
        )

    matches = [
        (pos, mask, mask & probe_mask)
        for hub in hubs
        for pos, (mask, probe_mask) in hub.items()
    ]
    masks = edited_repeats._anchored_cohort_masks(
        np.ravel(matches), 3 * lengths_to_offsets([*map(len, hubs)]), min_span
    )
    assert masks.tolist() == [
        is_anchored(hub, 1) + 2 * is_anchored(hub, 2) for hub in hubs
    ]


@given(st.integers(0, 10**6), st.sampled_from([2, 30, 10**6]))
@settings(deadline=None, max_examples=30)
def test_batched_alignment_matches_per_pair_alignment_and_exact_jaccard(
    seed, vocab_size
):
    rng = np.random.default_rng(seed)
    rule = PassageRule(min_words=10, width=1)
    noise = rng.integers(vocab_size, size=(5, 80))
    texts = (
        np.where(rng.random((4, 80)) < 0.1, noise[1:], noise[0]).astype(np.uint64) << 20
    )
    aligner = Aligner(np.arange(4), texts.ravel(), 80 * np.arange(5), rule)

    def align(pairs):
        anchors = np.tile(np.arange(0, 80, 8), (2, len(pairs)))
        batches = aligner.passages(
            np.array(pairs).T, np.arange(len(pairs)).repeat(10), anchors
        )
        return sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )

    pairs = [
        (doc_id, hub_id)
        for doc_id in range(4)
        for hub_id in range(4)
        if doc_id != hub_id
    ]
    actual = align(pairs)
    assert actual == sorted(row for pair in pairs for row in align([pair]))
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        _,
        similarity,
        _,
    ) in actual:
        doc_set = set(texts[doc_id, start:end])
        source_set = set(texts[source_id, source_start:source_end])
        assert (
            source_id < doc_id
            and similarity
            == len(doc_set & source_set) / len(doc_set | source_set)
            >= 0.8
        )


def test_retains_only_shingles_of_unresolved_subsequences():
    reported = np.arange(60)
    short = np.arange(100, 110)
    unreported = np.arange(200, 260)

    def make_shingles(positions):
        return np.stack(
            [positions, positions + 1_000, np.full(len(positions), 2)], axis=1
        ).ravel()

    all_shingles = make_shingles(np.concatenate([reported, short, unreported]))
    needed = UnresolvedSubsequences(
        all_shingles, [[0, 64]], PassageRule()
    ).needed_shingles()
    assert needed.tolist() == make_shingles(unreported).tolist()
    assert not UnresolvedSubsequences(needed, [[0, 64], [200, 264]], PassageRule())


def test_second_verification_round_avoids_full_corpus_scan(spark, monkeypatch):
    passage = prose(1, 50)
    text_counts = []
    original_verify = passages._verified

    def spy_verify(pairs_df, texts_df, rule, workspace):
        text_counts.append(texts_df.count())
        return original_verify(pairs_df, texts_df, rule, workspace)

    monkeypatch.setattr(passages, "_verified", spy_verify)
    split_passage = passage[:30] + prose(2, 60) + passage[20:]
    texts = [
        split_passage,
        *[passage] * 3,
        *(prose(seed, 60) for seed in range(10, 30)),
    ]
    passages_df = repeated_passages(documents(spark, texts))
    assert_rows(passages_df, [(doc_id, 0, 50, 1, 0, 50, 1.0) for doc_id in (2, 3)])
    assert text_counts[:2] == [24, 2]


def test_workspace_stage_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    with Workspace(spark, "test") as workspace:
        staged_df = workspace.stage(spark.range(100).repartition(3, "id"))
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - files_before
        assert staged_df.count() == 100 and spark.conf.getAll == conf_before


def test_remove_passages_keeps_first_occurrence_and_all_rows(spark):
    passage = " ".join(prose(1, 60))
    rows = [
        (1, passage),
        (1, passage),
        (2, f" start\n{passage}  end"),
        (None, passage),
        (3, None),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, *rows))
    deduplicated_df = remove_passages(docs_df, repeated_passages(docs_df))
    rows[2] = 2, " start\nend"
    assert_rows(
        deduplicated_df,
        with_conflicting_columns(table(spark, DOCS_SCHEMA, *rows)).collect(),
    )


def test_empty_input_returns_no_passages(spark):
    assert_rows(repeated_passages(table(spark, DOCS_SCHEMA)), [])


def test_shared_passages_query_covers_exact_repeats_and_reports_exact_jaccard(
    spark, data_dir
):
    docs_pdf = read_pandas(data_dir, "documents")
    words_by_doc = dict(zip(docs_pdf.doc_id, map(lower_words, docs_pdf.text)))
    passage_rows = queries.shared_passages(spark, data_dir).where("is_repeat").collect()
    for row in passage_rows:
        doc_shingles = shingle_set(words_by_doc[row.doc_id][row.start : row.end])
        other_shingles = shingle_set(
            words_by_doc[row.other_doc_id][row.other_start : row.other_end]
        )
        assert (
            row.similarity
            == len(doc_shingles & other_shingles) / len(doc_shingles | other_shingles)
            >= 0.8
        )
        assert row.end - row.start >= 50 and row.other_doc_id < row.doc_id
    assert count_uncovered_words(words_by_doc, passage_rows) == {}
