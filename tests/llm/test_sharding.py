"""Test shard balance, stratification by source and determinism on synthetic rows."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shelfpulse.llm.sharding import with_shards, write_shards
from tests.llm.corpus import assert_extra_columns_preserved, documents, edge_case_rows
from tests.support import rows

DOC_COUNTS_BY_SOURCE = {"hot": 1400, "mid": 900, None: 500, "small": 203, "tiny": 8}
CORPUS = [
    (n, None, None, source)
    for n, source in enumerate(Counter(DOC_COUNTS_BY_SOURCE).elements())
]


def test_shards_are_stratified_by_source_without_task_skew(
    spark, like_a_cluster, shuffles
):
    actual = with_shards(documents(spark, CORPUS), shards=8).collect()
    assert_extra_columns_preserved(actual)
    assert sorted(row.doc_id for row in actual) == list(range(len(CORPUS)))
    assert max(map(max, shuffles())) < DOC_COUNTS_BY_SOURCE["hot"] / 2
    for shard in range(8):
        shard_rows = sorted(
            (row.slot, row.source) for row in actual if row.shard == shard
        )
        assert len(shard_rows) in (376, 377)
        assert [slot for slot, _ in shard_rows] == list(range(len(shard_rows)))
        for prefix in (shard_rows, shard_rows[:100]):
            counts = Counter(source for _, source in prefix)
            for source, size in DOC_COUNTS_BY_SOURCE.items():
                assert abs(counts[source] - size * len(prefix) / len(CORPUS)) < 2.5


def test_shard_assignment_depends_on_seed_but_not_input_order(spark):
    def get_assignments(corpus: list[tuple], seed: int) -> list[tuple]:
        return rows(
            with_shards(documents(spark, corpus), 3, seed), "doc_id", "shard", "slot"
        )

    assert (
        get_assignments(CORPUS[::-1], 1)
        == get_assignments(CORPUS, 1)
        != get_assignments(CORPUS, 2)
    )


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, edge_case_rows()).withColumn("slot", lit("stale"))
    write_shards(docs, tmp_path / "shards", shards=3)
    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for path in files for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert Counter(written_rows) == Counter(edge_case_rows())


def test_fewer_rows_than_shards(spark):
    sharded_df = with_shards(documents(spark, CORPUS[:3]), shards=8)
    assert rows(sharded_df, "shard", "slot") == [(0, 0), (2, 0), (5, 0)]
