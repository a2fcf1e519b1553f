from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fairstars.llm import queries
from fairstars.llm.support.steps import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic address for testing PII redaction.
EMAIL_ADDRESS = "someone@example.com"


def write_corpus(spark, corpus_dir, rows, labels):
    with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output, keyed by stage name.

    Documents with IDs in the 100s are low quality, the 200s too short, and the 300s exact or near duplicates.
    """
    texts = {i: generate_text(100, i) for i in range(60)}
    texts |= {
        60: f"{generate_text(100, 60)} {EMAIL_ADDRESS}",
        61: generate_text(30_000, 61),
        None: generate_text(100, 62),
    }
    texts |= {
        100 + i: generate_text(100, 100 + i).replace(" ", "### ") for i in range(20)
    }
    texts |= {200 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    texts |= {300: texts[0], 301: texts[1] + " more"}
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[2:4], labels
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_filters_low_quality_documents_then_deduplicates(after):
    assert ids(after["quality"]) == Counter([*range(62), None, 300, 301, 2, 3])
    assert ids(after["near_duplicates"]) == Counter([*range(62), None])


def test_redaction_only_modifies_documents_with_pii(after):
    original_texts = {row.doc_id: row.text for row in after["near_duplicates"]}
    assert [
        row.doc_id
        for row in after["personal_data"]
        if row.text != original_texts[row.doc_id]
    ] == [60]
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in after["personal_data"]
    )


def test_upsamples_highest_weight_source_and_tokenizes_every_row(after):
    assert {ids(after["mixing"])[doc_id] for doc_id in range(0, 61, 3)} == {3}
    assert set(after["mixing"]) <= set(after["personal_data"])
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text, add_eos=True))
        for row in after["mixing"]
    )
    assert Counter((row.doc_id, *row.ids) for row in after["encoding"]) == expected


def test_all_stages_except_last_preserve_columns(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(after[name][0].asDict()) == list(after["input"][0].asDict())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result.isEmpty()
    )
