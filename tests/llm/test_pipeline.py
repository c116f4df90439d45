"""Pipeline tests on a synthetic corpus with one test case for each stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

import corpus_pipeline
from meterworks.llm import queries
from meterworks.llm.frames import stored
from meterworks.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import make_corpus_df, generate_text
from tests.support import assert_same_rows

ITEM = generate_text(900, 20)
PASSAGE = generate_text(901, 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(40)} | {
    40: f"{generate_text(40, 50)} {PASSAGE}"
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
    for doc_id in range(50, 70)
} | {70: None, 71: ""}
DUPLICATE_DOCS = {80: CLEAN_DOCS[1], 81: CLEAN_DOCS[2].replace(" ", "\n", 3)}
SHARED_PASSAGE_DOCS = {90: f"{generate_text(90, 50)}:{PASSAGE}"}
CONTAMINATED_DOCS = {95: f"{generate_text(95, 50)} {ITEM}"}


def write_inputs(data_dir, texts: dict) -> str:
    labelled_ids = [*range(30), *range(50, 65)]
    tables = {
        "documents": {
            "doc_id": pa.array(texts.keys(), pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
        },
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(doc_id in CLEAN_DOCS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    data_dir = write_inputs(tmp_path, texts)
    docs_df = make_corpus_df(spark, [*texts.items(), (None, CLEAN_DOCS[3])])
    trimmed_docs = {90: SHARED_PASSAGE_DOCS[90].removesuffix(PASSAGE)}
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS,
    ]
    expected_by_stage += [
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes, name
        assert dict(docs_df.select("doc_id", "text").collect()) == expected, name

    packed_tokens = dict.fromkeys(expected_by_stage[-1], [])
    for piece in sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    ):
        packed_tokens[piece.doc_id] = (
            packed_tokens[piece.doc_id] + np.frombuffer(piece.ids, "<u4").tolist()
        )
    encode = Tokenizer.from_file(
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    ).encode
    assert packed_tokens == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in expected_by_stage[-1].items()
    }


def test_deduplication_keeps_one_row_per_group_with_duplicate_rows(spark, tmp_path):
    rows = [
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[1]),
        (2, CLEAN_DOCS[1]),
        (3, CLEAN_DOCS[3]),
        (4, None),
        (4, None),
        (5, ""),
        (None, "a"),
    ]
    docs_df = make_corpus_df(spark, rows).withColumn(
        "count", create_map(lit("a"), lit(1))
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, docs_df, str(tmp_path)
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, CLEAN_DOCS[1]), (3, CLEAN_DOCS[3]), (4, None)],
    )


def test_decontamination_drops_all_rows_sharing_a_contaminated_id(spark, tmp_path):
    clean_rows = [(2, CLEAN_DOCS[2]), (2, CLEAN_DOCS[2]), (3, None), (4, "")]
    docs_df = make_corpus_df(
        spark, [(1, CLEAN_DOCS[1]), (1, CONTAMINATED_DOCS[95]), *clean_rows]
    )
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, docs_df, write_inputs(tmp_path, {})
    )
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_inputs(tmp_path, {})).collect() == []
    )
