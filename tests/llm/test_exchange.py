import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm.batches import map_groups
from panelkit.llm.exchange import Exchange
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("span", [1, 4, 100])
def test_delivers_each_record_exactly_once_with_sender_id(spark, span):
    exchange = Exchange({"small": np.uint16, "large": np.int64}, span)
    rng = np.random.default_rng(0)
    sent_tables = []
    expected = []
    for sender in range(30):
        receivers = np.sort(rng.integers(0, 23, 5 * sender))
        small, large = rng.integers(0, 2**16, 5 * sender), rng.integers(
            -(2**62), 2**62, 5 * sender
        )
        sent_tables.append(exchange.send(sender, receivers, small, large))
        expected += [
            (sender, *row) for row in np.stack([small, large, receivers], 1).tolist()
        ]

    def decode_group(group):
        records = exchange.receive(group)
        receivers = np.full(len(records[0]), group["receiver"][0].as_py())
        return pa.table([*np.stack([*records, receivers])], list("abcd"))

    sent_df = spark.createDataFrame(
        pa.concat_tables(sent_tables).to_pylist(), exchange.schema
    )
    result_df = map_groups(
        exchange.deliver(sent_df),
        decode_group,
        "a bigint, b bigint, c bigint, d bigint",
    )
    assert_same_rows(result_df, expected)


def test_batches_many_records_per_row_with_millions_of_groups():
    receivers = np.sort(np.random.default_rng(0).integers(0, 8_000_000, 300_000))
    rows = Exchange.among(25_000_000, keys=np.uint32).send(7, receivers, receivers)
    assert len(rows) < len(receivers) / 150
