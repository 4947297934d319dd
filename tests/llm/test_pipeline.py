"""Test the pipeline on a synthetic corpus with one targeted case per stage."""

import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from postalmanac.llm.jobs import PACKING_TOKENIZER
from postalmanac.sinks.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, tokenizer_file
from tests.support import collect_row_counts, collect_rows

PASSAGE = random_text(500, 51)
QUESTION = random_text(501, 12)
CLEAN_DOCS = {n: random_text(n, 60 + 9 * n) for n in range(30)}
UPPERCASE_DOCS = {
    n: random_text(n, 80).upper().replace(" ", "!! ") for n in range(30, 40)
}
DUPLICATE_DOCS = {40: CLEAN_DOCS[20], 41: CLEAN_DOCS[21] + " and more"}
REPEATED_PASSAGE_DOCS = {
    n: f"{random_text(n, 70)} {n}\n{PASSAGE}\n{n % 10} {random_text(n + 99, 70)}"
    for n in (42, 43)
}
CONTAMINATED_DOCS = {44: f"{random_text(44, 80)} {QUESTION}"}
ROWS = list(
    (
        CLEAN_DOCS
        | UPPERCASE_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    ).items()
)


@pytest.fixture
def folder(tmp_path):
    tokenizer_file(PACKING_TOKENIZER)
    tables = {
        "labels": {"doc_id": range(40), "quality": [1] * 30 + [0] * 10},
        "benchmark": {"item_id": [1], "text": [QUESTION]},
        "documents": {
            "doc_id": pa.array([], pa.int64()),
            "text": pa.array([], pa.string()),
        },
    }
    for name, columns in tables.items():
        pyarrow.parquet.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_cleans_target_docs_and_handles_edge_cases(spark, folder):
    def make_docs_df(rows):
        return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))

    docs_df = make_docs_df(ROWS)
    edge_case_df = make_docs_df(EDGE_CASE_ROWS)
    is_corpus_doc = expr("(doc_id < 100) IS TRUE")
    stage_outputs, edge_case_counts = [], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df.union(edge_case_df), folder), name)
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "n_chars != length(text) OR score || kept != 'minemine'"
        ).isEmpty()
        docs_df = result_df.filter(is_corpus_doc)
        stage_outputs.append(dict(collect_rows(docs_df.select("doc_id", "text"))))
        edge_case_counts.append(
            collect_row_counts(result_df.filter(~is_corpus_doc).select("doc_id"))
        )

    trimmed = {
        n: text.replace(f"\n{PASSAGE}\n", "")
        for n, text in REPEATED_PASSAGE_DOCS.items()
    }
    assert stage_outputs == [
        CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed,
    ]
    assert edge_case_counts[1] == {
        (900,): 1,
        (902,): 1,
        (None,): 1,
        (903,): 2,
        (904,): 1,
        (2**40,): 1,
    }
    assert (
        edge_case_counts[2]
        == edge_case_counts[3]
        == collect_row_counts(edge_case_df.select("doc_id"))
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, docs_df.union(edge_case_df), folder
    )
    assert collect_row_counts(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_row_counts(docs_df.union(edge_case_df).select("doc_id"))


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(spark):
    digits = " ".join(random_text(1, 51, "0123456789").replace(" ", "")[:51])
    fifty_words = " ".join(f"w{n:03}" for n in range(50))
    long_word, shorter_word = (
        random_text(n, 200, "uvwxyz").replace(" ", "")[:n] for n in (400, 399)
    )
    remainders = {
        digits: "",
        long_word: "",
        fifty_words: fifty_words,
        shorter_word: shorter_word,
    }
    templates = ["<{}>", "[{}]"]
    rows = enumerate(
        template.format(passage) for passage in remainders for template in templates
    )
    cleaned_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, rows), ""
    )
    expected = enumerate(
        template.format(text) for text in remainders.values() for template in templates
    )
    assert sorted(collect_rows(cleaned_df.select("doc_id", "text"))) == list(expected)


def test_pipeline_handles_empty_corpus(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert "sequence_id" in packed_df.columns and not collect_rows(packed_df)
