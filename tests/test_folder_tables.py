"""Streams read a table the same way whether it is one file or a folder of parts."""

import pytest
from pyspark.errors import AnalysisException

from tickflow.plans import streams
from tickflow.sources.tables import read_messages, read_ticks

from tests.compare import assert_same_rows, rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two folders with the same ticks and messages, as single files and as folders of parts."""
    import os

    from tests.conftest import data_root

    single = os.path.join(data_root(), "sf0.001")
    parts = str(tmp_path_factory.mktemp("parts"))
    read_ticks(spark, single).repartition(3).write.parquet(f"{parts}/ticks.parquet")
    read_messages(spark, single).repartition(3).write.parquet(f"{parts}/tick_messages.parquet")
    return single, parts


@pytest.mark.parametrize("job", [streams.read_message_stream, streams.checkpointed_updates, streams.volume_stream_report])
def test_parts_and_single_file_give_the_same_rows(spark, folders, job):
    single, parts = (job(spark, folder).toPandas() for folder in folders)
    assert len(single)
    assert_same_rows(rows(parts, list(single)), rows(single, list(single)))


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        streams.read_message_stream(spark, scratch)
