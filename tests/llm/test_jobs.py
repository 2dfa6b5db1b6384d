"""Tests for the built-in corpus jobs and the pipeline, using the sample corpus and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import index_by_id, make_edge_case_corpus, make_dirty_documents
from tests.support import assert_same_rows, records, to_sorted_tuples
from touchledger.llm import queries
from touchledger.llm.corpus import materialize

TABLES = ("documents", "benchmark", "labels")
COLUMNS = {
    queries.token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.passage_dedup: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,source_ids:array<bigint>",
    queries.piece_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.token_file_round_trip: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.simhash_groups: "fingerprint:string,component_id:bigint",
    queries.personal_data_surrogates: "text:string,n_mentions:bigint,kinds:array<string>",
    queries.repeated_bytes: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.benchmark_overlap: "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
    queries.exact_copies: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.toxicity_scores: "held_out:boolean,score:double,predicted:int",
    corpus_pipeline.run: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string,ids:array<int>",
}


def test_empty_tables_return_empty_results_with_expected_schema(
    spark, sample_dir, tmp_path
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )

    def assert_empty_with_schema(job) -> None:
        result = job(spark, str(tmp_path))
        assert result.schema.simpleString().startswith(
            f"struct<doc_id:bigint,{COLUMNS[job]}"
        ) and not records(result)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(assert_empty_with_schema, COLUMNS))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact copies", "benchmark overlap"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(
            records(job(spark, sample_dir)),
            connection.sql(sql).to_arrow_table().to_pylist(),
        )


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    edge_case_df = make_dirty_documents(
        spark,
        {doc_id // 2 + 5000: text for doc_id, text in make_edge_case_corpus().items()},
    )
    docs = queries.table(spark, sample_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.columns == columns and docs.filter("doc_id is null").count() == 2
        stage_outputs.append(
            dict(to_sorted_tuples(docs.filter("doc_id is not null"), "doc_id", "text"))
        )
    non_toxic, exact_deduped, simhash_deduped, decontaminated = stage_outputs

    labels = to_sorted_tuples(
        queries.table(spark, sample_dir, "labels"), "doc_id", "toxic"
    )
    assert sum((doc_id in non_toxic) != toxic for doc_id, toxic in labels) > 0.95 * len(
        labels
    )
    assert set(exact_deduped) == set(
        {non_toxic[doc_id] or "": doc_id for doc_id in sorted(non_toxic)}.values()
    )
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in exact_deduped.items()
    }
    assert set(simhash_deduped) == set(
        brute_force.hamming_components(fingerprints, 2).values()
    )
    overlap = brute_force.contamination(
        simhash_deduped,
        to_sorted_tuples(queries.table(spark, sample_dir, "benchmark")),
        10,
    )
    assert (
        set(decontaminated)
        == {doc_id for doc_id, (_, n_hit, _) in overlap.items() if not n_hit}
        < set(simhash_deduped)
    )

    encoded = index_by_id(
        corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).filter(
            "doc_id is not null"
        )
    )
    digests = {
        doc_id: sha256((text or "").replace("▁", " ").encode()).hexdigest()
        for doc_id, text in decontaminated.items()
    }
    assert {doc_id: row["decoded_sha256"] for doc_id, row in encoded.items()} == digests
