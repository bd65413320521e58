from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import shared_keys
from tests.support import collect_sorted_rows


def keyed_slice(doc_ids, keys):
    columns = shared_keys.build_key_columns(
        doc_ids, keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
    )
    return pa.table({"doc_id": doc_ids, **columns})


@pytest.mark.parametrize("fan_out", [1 << 14, 4])
def test_documents_sharing_a_key_get_min_doc_id_as_leader(
    spark, tmp_path, monkeypatch, fan_out
):
    monkeypatch.setattr(shared_keys, "_FAN_OUT", fan_out)
    rng = np.random.default_rng(1)
    doc_ids_by_key = defaultdict(set)
    doc_ids = rng.integers(0, 150, 200)
    keys = rng.choice(rng.integers(-(2**63), 2**63, 1500), (200, 10))
    for doc_id, doc_keys in zip(doc_ids.tolist(), keys.tolist()):
        for key in doc_keys:
            doc_ids_by_key[key].add(doc_id)
    keyed_df = spark.createDataFrame(
        pa.concat_tables(map(keyed_slice, np.split(doc_ids, 4), np.split(keys, 4)))
    )
    expected = {
        (doc_id, key, min(group))
        for key, group in doc_ids_by_key.items()
        if len(group) > 1
        for doc_id in group
    }
    result_df = shared_keys.shared_keys(keyed_df, str(tmp_path))
    assert (
        set(
            collect_sorted_rows(
                result_df.selectExpr("doc_id", "explode(keys)", "leader")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "doc_ids", [np.arange(1000), np.full(1000, 7)], ids=["copies", "repeated rows"]
)
def test_hot_key_is_emitted_once_per_batch(doc_ids):
    docs = keyed_slice(doc_ids, np.tile([11, 12, 11], (1000, 1)))
    (packets,) = shared_keys._pack_documents(docs.to_batches(), buckets=5)
    assert shared_keys._unpack_packets(pa.table(packets))[0].tolist() == [11, 12]
