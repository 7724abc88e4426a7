import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from costmill.llm.corpus import read_corpus_table, store
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    near_duplicate_components,
    prose,
    token_ids,
    with_null_ids_and_duplicates,
)


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    results = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_by_id(result, "text") for result in results[:-1]
    )
    assert (
        raw.items()
        > filtered.items()
        > exact_deduped.items()
        > near_deduped.items()
        > mixed.items()
    )

    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) != row["quality"] for row in labels
    ) < 0.01 * len(labels)
    assert set(exact_deduped) == set(
        {
            text.encode().lower(): doc_id for doc_id, text in sorted(filtered.items())
        }.values()
    )
    assert set(near_deduped) == {
        component for _, component in near_duplicate_components(exact_deduped).values()
    }
    token_counts = {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in near_deduped.items()
    }
    assert (
        0.8
        <= sum(token_counts[doc_id] for doc_id in mixed) / sum(token_counts.values())
        < 0.9
    )
    packed_counts = collect_by_id(
        results[-1].groupBy("doc_id").sum("length"), "sum(length)"
    )
    assert packed_counts == {doc_id: token_counts[doc_id] for doc_id in mixed}


def test_every_stage_handles_edge_case_rows(spark, data_root):
    texts = [*EDGE_CASE_TEXTS, " ".join(prose(1, 400_000))]
    nulls = pa.nulls(len(texts), pa.string())
    docs_df = with_null_ids_and_duplicates(
        documents(spark, texts, lang=nulls, source=nulls)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, docs_df, str(data_root / "sf0.001"))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set() < set(filtered_df.collect()) <= set(docs_df.collect())
    assert pack(spark, docs_df, "").filter("piece = 0").count() == docs_df.count()


def test_empty_input_returns_no_rows(spark, data_root, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / name).slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
