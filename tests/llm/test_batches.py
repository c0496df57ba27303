import pyarrow as pa
import pytest

from tiermill.llm.batches import ROW_BYTES, rechunk_batches, small_batches


def test_small_batches_limits_batch_size_only_within_context(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes():
        texts_df = spark.range(1000, numPartitions=1).selectExpr(
            "repeat('a', 10000) AS text"
        )
        return max(
            row.bytes
            for row in texts_df.mapInArrow(get_batch_sizes, "bytes long").collect()
        )

    with small_batches(spark):
        assert get_max_batch_bytes() < 3_000_000
    assert get_max_batch_bytes() > 10_000_000


@pytest.mark.parametrize("rows_per_batch", [1, 3, 10])
def test_rechunking_is_independent_of_input_batch_size(rows_per_batch):
    rows = pa.record_batch({"text": [str(n) * ROW_BYTES for n in range(10)]})
    batches = [
        rows[:0],
        *(rows[n : n + rows_per_batch] for n in range(0, 10, rows_per_batch)),
    ]
    assert list(rechunk_batches(batches, 8 * ROW_BYTES)) == [
        rows[:4],
        rows[4:8],
        rows[8:],
    ]
