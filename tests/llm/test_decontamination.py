import pyarrow as pa
import pytest

from meterworks.llm import queries
from meterworks.llm.decontamination import find_contamination
from tests.llm.support import (
    contamination,
    make_corpus_df,
    filter_rows_with_id,
    generate_text,
    sha256,
    read_parquet_rows,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def test_contamination_matches_brute_force_on_edge_cases(spark):
    item = generate_text(1, 30)
    words = item.split()
    word_template = "samefirst{}samelast"
    items = [
        (1, item),
        (1, item),
        (10, " ".join(words[5:17])),
        (2, "One"),
        (3, "ab ab"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "漢字かな 😀"), (6, word_template.format("x")), (7, "left right")]
    texts = [
        f"{generate_text(2, 9000)} {item}",
        " ".join(words[:9]),
        "--".join(words[4:15]).title(),
        " ".join(words[-10:]),
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            word_template.format("x"),
            word_template.format("y"),
            "left",
            "right",
            "left",
            "right",
        ]
    )
    result_df = find_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(result_df, contamination(filter_rows_with_id(rows), items))


def test_texts_with_duplicate_ids_are_checked_independently(spark):
    docs = [(1, "a b c"), (1, "z"), (1, "z z z x y")]
    items = [(1, "a b"), (2, "x y")]
    assert_same_rows(
        find_contamination(
            make_corpus_df(spark, docs), make_benchmark_df(spark, items)
        ),
        contamination(docs, items),
    )


def test_lower_containment_threshold_matches_passage_with_changed_word(spark):
    item = "a b c d e f g h i j"
    rows = [
        (1, item),
        (2, "z z a b c d ! e f g h i J"),
        (3, "a b c d x f g h i j"),
        (4, "a x c d e f g x i j"),
    ]
    result_df = find_contamination(
        make_corpus_df(spark, [*rows, (5, item[2:])]),
        make_benchmark_df(spark, [(1, item)]),
        10,
        0.6,
    )
    assert {row.doc_id: len(row.hit_words) for row in result_df.collect()} == {
        1: 10,
        2: 10,
        3: 10,
        4: 0,
        5: 0,
    }


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    assert_same_rows(
        find_contamination(
            make_corpus_df(spark, docs), make_benchmark_df(spark, items)
        ),
        contamination(docs, items),
    )


def test_benchmark_contamination_query_matches_brute_force(spark, data_dirs):
    docs = read_parquet_rows(data_dirs["small"], "documents", "doc_id", "text")
    items = read_parquet_rows(data_dirs["small"], "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dirs["small"]), expected
    )
