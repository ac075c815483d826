from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.llm.samples import (
    reference_token_ids,
    make_random_text,
    with_conflicting_columns,
)
from tillbook.llm.corpus import SCHEMAS
from tillbook.llm.jobs import training_encoding
from tillbook.sources.workspace import materialize

FOOTER = "All rights reserved."
TOXIC_DOC_IDS = set(range(0, 200, 8))
# All texts, including the insult in the toxic ones, are synthetic test data.
TEXTS = {
    n: f"{make_random_text(60, n)}{' numbskull' * 4 * (n in TOXIC_DOC_IDS)}\n{FOOTER}"
    for n in range(200)
} | {
    300: None,
    301: "",
    302: make_random_text(5000, 302),
    # An exact duplicate that line dedup empties, and a rewrapped duplicate that only the similarity join detects.
    303: make_random_text(60, 1),
    304: make_random_text(60, 2).replace(" ", "\n", 30).replace("\n", " ", 29),
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    data_dir = tmp_path_factory.mktemp("pipeline")
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(120)]
    frame(spark, SCHEMAS["labels"], [*labels, (None, None, None)]).write.parquet(
        str(data_dir / "labels.parquet")
    )
    rows = [
        (n, text, None, "web" if n % 10 else None, text and len(text) or None)
        for n, text in TEXTS.items()
    ]
    docs = frame(
        spark, SCHEMAS["documents"], [*rows, rows[5], (None, "no id", None, None, None)]
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(
            stage(spark, with_conflicting_columns(docs), str(data_dir))
        )
    return results


def collect_doc_ids(docs) -> set:
    return {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}


def test_intermediate_stages_preserve_documents_schema(spark, outputs):
    assert [docs.dtypes for docs in outputs.values()][:-1] == [
        frame(spark, SCHEMAS["documents"], []).dtypes
    ] * 4


def test_toxicity_stage_drops_labelled_and_unlabelled_toxic_documents(outputs):
    assert collect_doc_ids(outputs["toxicity"]) == TEXTS.keys() - TOXIC_DOC_IDS | {None}


def test_line_dedup_drops_duplicate_lines_and_emptied_documents(outputs):
    assert collect_doc_ids(outputs["line_dedup"]) == TEXTS.keys() - TOXIC_DOC_IDS - {
        303
    }
    assert collect_doc_ids(outputs["line_dedup"].filter(f"text LIKE '%{FOOTER}'")) == {
        1
    }
    assert outputs["line_dedup"].filter("n_chars != length(text)").isEmpty()


def test_keeps_one_document_per_near_duplicate_cluster(outputs):
    assert collect_sorted_rows(outputs["near_duplicates"]) == collect_sorted_rows(
        outputs["line_dedup"].filter("doc_id != 304")
    )


def test_mixing_upsamples_small_source_and_downsamples_large_source(outputs):
    before, after = (
        Counter(collect_sorted_rows(outputs[name], "source"))
        for name in ("near_duplicates", "mixing")
    )
    assert after[(None,)] > 2 * before[(None,)]
    assert after[("web",)] < before[("web",)]
    assert set(collect_sorted_rows(outputs["mixing"])) < set(
        collect_sorted_rows(outputs["near_duplicates"])
    )


def test_packing_preserves_token_counts_of_sampled_documents(outputs):
    expected, packed = Counter(), Counter()
    doc_ids, texts = zip(*collect_sorted_rows(outputs["mixing"], "doc_id", "text"))
    for doc_id, ids in zip(doc_ids, reference_token_ids(training_encoding(), texts)):
        expected[doc_id] += len(ids)
    for doc_id, length in collect_sorted_rows(outputs["packing"], "doc_id", "length"):
        packed[doc_id] += length
    assert packed == expected


def test_empty_input_returns_no_pieces(spark, tmp_path):
    for name in ("documents", "labels"):
        frame(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
