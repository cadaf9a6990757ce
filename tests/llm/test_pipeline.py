"""Test the pipeline end to end on synthetic cases, and the reports on the sample tables."""

import random

import duckdb
import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from mainstreet.llm import jobs
from mainstreet.llm.packing import TOKENIZER_FILE
from mainstreet.llm.vocabulary import read_vocabulary
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import make_numbered_documents, generate_prose


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 200) for _ in range(60)]
    prefix, suffix, message = (generate_prose(rng, 90) for _ in range(3))
    # The low-quality texts and the email address are synthetic.
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in generate_prose(rng, 80).split())
        for _ in range(10)
    ]
    expected_by_input = {
        f"{prefix} ({clean_texts[0][200:700]}) {suffix}": f"{prefix} () {suffix}",
        f"{message} jo@example.com again": f"{message} <EMAIL> again",
    }
    texts = [
        *clean_texts,
        *expected_by_input,
        clean_texts[1],
        clean_texts[2].replace(" ", "  "),
        None,
        *low_quality_texts,
    ]
    make_numbered_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    actual = {}
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, _, ids in collect_sorted_tuples(packed_df, "doc_id", "start", "ids"):
        actual.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_buffer(read_vocabulary(TOKENIZER_FILE))
    expected = [
        [*tokenizer.encode(text).ids, 1]
        for text in [*clean_texts, *expected_by_input.values()]
    ]
    assert actual == dict(enumerate(expected))


def test_repeated_words_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(jobs.REPEATED_WORDS_SQL).fetchall())
    assert (
        collect_sorted_tuples(jobs.repeated_words(spark, f"{data_root}/sf0.01"))
        == expected
    )
    assert any(removed for _, _, removed, _ in expected)
