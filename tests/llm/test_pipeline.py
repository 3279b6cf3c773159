"""Test the pipeline end to end on a corpus of known cases. Insults and secrets are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from placetally.llm.packing import DEFAULT_TOKENIZER
from placetally.llm.secret_scan import REDACTION
from placetally.sources.folders import materialize
from tests.llm.corpus import prose, get_tokenizer_path

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SECRET = hashlib.sha1(b"made up").hexdigest()
CLEAN, TOXIC = range(100), range(100, 140)
COPY, REWRAPPED, WITH_FOOTER, LEAKY, EMPTY, NULL = range(200, 206)


def write_corpus(table, folder, documents):
    rows = [
        (n, text, None, "web" if n else None, len(text or "")) for n, text in documents
    ]
    labels = [(n, int(n in TOXIC)) for n, _ in documents if n in range(135)]
    table(rows, CORPUS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(16)
    texts_by_id = {n: f"{prose(rng, 60)}\n{prose(rng, 60)}" for n in (*CLEAN, None)}
    texts_by_id[0] += f"\nAll rights reserved, 2020.\n{prose(rng, 20_000)}"
    texts_by_id |= {n: " clod ".join(prose(rng, 25) for _ in range(5)) for n in TOXIC}
    return texts_by_id | {
        COPY: texts_by_id[1],
        REWRAPPED: texts_by_id[2].replace("\n", " "),
        WITH_FOOTER: f"{prose(rng, 60)}\nALL RIGHTS RESERVED 2021",
        LEAKY: f'{prose(rng, 60)} token = "{SECRET}"',
        EMPTY: "",
        NULL: None,
    }


def test_each_stage_removes_only_its_target_content(spark, table, tmp_path, texts):
    folder = write_corpus(table, tmp_path, [*texts.items(), (3, texts[3])])
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    documents_df = documents_df.withColumns(
        {name: lit("mine") for name in ("score", "doc", "row", "ids")}
    )
    input_dtypes = documents_df.dtypes
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, folder))
        assert documents_df.dtypes == input_dtypes
        stage_outputs.append({row.doc_id: row.text for row in documents_df.collect()})

    expected = {n: text for n, text in texts.items() if n not in TOXIC}
    assert stage_outputs[0] == expected
    expected[COPY] = ""
    expected[WITH_FOOTER] = texts[WITH_FOOTER].split("\n")[0]
    assert stage_outputs[1] == expected
    del expected[REWRAPPED], expected[EMPTY], expected[NULL]
    assert stage_outputs[2] == expected
    expected[LEAKY] = texts[LEAKY].replace(SECRET, REDACTION)
    assert stage_outputs[3] == expected
    assert documents_df.filter(
        "n_chars = length(text) AND score = 'mine'"
    ).count() == len(expected)

    pieces = (
        corpus_pipeline.packed(spark, documents_df, folder).orderBy("start").collect()
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(DEFAULT_TOKENIZER)))
    for doc_id, text in expected.items():
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(table, tmp_path, []))
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
