import math
import random
from collections import Counter

from postalmanac.llm import __main__ as command_line
from postalmanac.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fit_fingerprint,
    fingerprint_similarity,
)
from postalmanac.operators.relational import create_report_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, reference_tokenize, random_text
from tests.support import collect_rows

VOCABULARY = random_text(0, 2000, "pqrstuvwxyz").split()
TEXTS = [["the", *random.Random(n).sample(VOCABULARY, 100)] for n in range(120)]
ROWS = [(n, " ".join(words)) for n, words in enumerate(TEXTS)]


def test_lexicon_keeps_words_within_idf_range(spark):
    doc_freqs = Counter(
        word for _, text in ROWS for word in set(reference_tokenize(text))
    )
    expected = sum(
        n > 1 and 2.5 <= math.log(len(ROWS) / n) <= 3.5 for n in doc_freqs.values()
    )
    assert len(build_lexicon(documents(spark, ROWS), (2.5, 3.5))) == expected > 0


def test_similarity_decreases_with_edit_size(spark):
    pairs = []
    for words, other_words in zip(TEXTS, TEXTS[1:]):
        edits = [
            [word.upper() for word in reversed(words[1:])] * 2 + ["neverseen"],
            words[:-2] + other_words[-2:],
            words[:50] + other_words[50:],
            other_words,
        ]
        pairs += [
            (size, " ".join(words), " ".join(edit)) for size, edit in enumerate(edits)
        ]
    fingerprint = fit_fingerprint(documents(spark, ROWS))
    pairs_df = create_report_df(spark, pairs, "size int, a string, b string")
    pairs_df = pairs_df.withColumn(
        "likeness", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    means = dict(collect_rows(pairs_df.groupBy("size").avg("likeness")))
    assert 1 == means[0] > means[1] > 0.7 and 0.3 > means[2] > 0.05 and means[3] < 0.02


def test_edge_case_fingerprints_match_iff_texts_are_equal(spark):
    fingerprints_df = fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    rows = collect_rows(
        fingerprints_df.select(
            "text", "fingerprint", fingerprint_similarity("fingerprint", "fingerprint")
        )
    )
    assert [row[2] for row in rows] == [1] * len(EDGE_CASE_ROWS)
    pairs = {(text or "", fingerprint) for text, fingerprint, _ in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert not dict(pairs)[""].strip(":")


def test_cli_handles_empty_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    command_line.main(
        ["document_fingerprints", f"--data={tmp_path}", f"--output={tmp_path}/out"]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.columns == ["doc_id", "fingerprint"] and not collect_rows(
        output_df
    )
