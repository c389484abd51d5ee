import random
from itertools import pairwise

import pytest

import corpus_pipeline
from lendpulse.llm.byte_bpe import ByteBpe, decode
from lendpulse.llm.corpus import (
    BATCH_BYTES_CONFIG_KEY,
    corpus_job,
    read_table,
    resolve_tokenizer_path,
)
from lendpulse.session import materialize
from tests.llm.texts import (
    documents,
    generate_labelled_corpus,
    make_labelled_tables,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

CORPUS = generate_labelled_corpus(900)
CLEAN_TEXTS = {
    n: text for n, (text, quality, toxic) in enumerate(CORPUS) if quality and not toxic
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs, labels = make_labelled_tables(spark, CORPUS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def run_pipeline_stages(spark, docs, folder):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, folder)))
    return results


def decode_packed_texts(pieces_df):
    """Decode each document's pieces back into text, dropping the end-of-document token."""
    texts = {}
    bpe = ByteBpe.from_tokenizer_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    for piece in decode(pieces_df, bpe).orderBy("piece").collect():
        texts[piece.doc_id] = texts.get(piece.doc_id, b"") + piece.utf8
    return {doc_id: text[:-1].decode() for doc_id, text in texts.items()}


def test_writes_exactly_the_clean_documents_as_sequences(spark, folder, tmp_path):
    corpus_pipeline.main([folder, f"{tmp_path}/sequences"])
    pieces = [
        (doc_id, 0, row.ids[4 * start : 4 * end])
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, 2048]), strict=True
        )
    ]
    assert (
        decode_packed_texts(
            make_df(spark, "doc_id bigint, piece int, ids binary", pieces)
        )
        == CLEAN_TEXTS
    )


def test_all_stages_apply_to_edge_case_rows_and_long_text(spark, folder):
    rng = random.Random(3)
    duplicate_text, null_id_text, long_text = (
        generate_prose(rng, num_words) for num_words in (180, 180, 450_000)
    )
    # The password is a dummy test value.
    rows = [
        (1000, None),
        (1001, ""),
        (1002, duplicate_text),
        (1002, duplicate_text),
        (1003, duplicate_text.replace(" ", "  ", 1)),
    ]
    rows += [(None, null_id_text), (1004, f"{long_text} password: kdjwomqz")]
    ids, texts = zip(*rows, strict=True)
    docs = spark.read.parquet(f"{folder}/documents.parquet").union(
        documents(spark, texts, ids, [None] * len(rows))
    )
    docs = with_conflicting_columns(docs)
    *filtered_dfs, pieces_df = run_pipeline_stages(spark, docs, folder)

    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    non_toxic_count = sum(not toxic for _, _, toxic in CORPUS)
    assert [df.count() for df in filtered_dfs] == [
        non_toxic_count + 7,
        len(CLEAN_TEXTS) + 5,
        len(CLEAN_TEXTS) + 3,
        len(CLEAN_TEXTS) + 3,
    ]
    assert filtered_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert decode_packed_texts(pieces_df) == CLEAN_TEXTS | {
        1002: duplicate_text,
        None: null_id_text,
        1004: f"{long_text} password: [SECRET]",
    }


def test_all_stages_handle_empty_input(spark, folder):
    assert [
        df.count() for df in run_pipeline_stages(spark, documents(spark, []), folder)
    ] == [0] * 5


def test_batch_size_is_set_only_by_corpus_job_and_only_if_unset(spark, folder):
    session = spark.newSession()
    read_table(session, folder, "documents")
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
    get_job_batch_size = corpus_job(
        lambda job_session: job_session.conf.get(BATCH_BYTES_CONFIG_KEY)
    )
    assert get_job_batch_size(session) == "2m"
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "9m")
    assert get_job_batch_size(session) == "9m"
