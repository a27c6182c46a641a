"""Versioned tables and the batch log: what a stopped or repeated write leaves behind."""

import os
import tempfile

from funnelcast.sources.store import BatchLog, VersionedTable, list_data_files


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_batch_log_counts_each_batch_once(spark):
    log = BatchLog(spark, scratch())
    df = spark.createDataFrame([(1,), (2,)], "x long")
    assert log.append(df, 0)
    assert not log.append(df, 0)
    assert log.append(df, 3)
    # A stopped attempt leaves a folder without the commit marker; it is ignored.
    os.makedirs(f"{log.path}/batch=000000000005/attempt=stopped")
    with open(f"{log.path}/batch=000000000005/attempt=stopped/part-0.parquet", "wb") as fh:
        fh.write(b"not a finished file")
    assert log.batch_ids() == [0, 3]
    assert sorted(r["x"] for r in log.read().collect()) == [1, 1, 2, 2]
    assert sorted(r["batch_id"] for r in log.read(with_batch=True).collect()) == [0, 0, 3, 3]


def test_versioned_table_adds_versions_and_reads_the_newest_complete(spark):
    table = VersionedTable(spark, scratch())
    assert table.read() is None
    assert table.write(spark.createDataFrame([(1,)], "x long")) == 1
    # An unfinished version (no commit marker) is skipped by readers and by numbering.
    os.makedirs(f"{table.path}/v=0000000002")
    assert table.read().collect()[0]["x"] == 1
    assert table.write(spark.createDataFrame([(7,)], "x long")) == 3
    assert table.read().collect()[0]["x"] == 7
    assert table.read(1).collect()[0]["x"] == 1


def test_listing_skips_markers(spark):
    table = VersionedTable(spark, scratch())
    table.write(spark.createDataFrame([(1,), (2,)], "x long").repartition(2))
    files = list_data_files(spark, table.version_path(1))
    assert files and all(not os.path.basename(p).startswith(("_", ".")) for p, _, _ in files)


def test_raw_load_writes_rejects_with_table_and_reason(spark):
    import os

    from funnelcast.plans.upserts import load_inputs

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        import pytest

        pytest.skip("TEST_DATA_DIR is not set")
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    data = odd if os.path.isdir(odd) else os.path.join(root, "sf0.001")
    out = scratch()
    counts = {r["table_name"]: r for r in load_inputs(spark, data, out).collect()}
    for name, r in counts.items():
        written = spark.read.parquet(f"{out}/{name}")
        rejected = written.where("outcome = 'rejected'")
        assert rejected.count() == r["rows_rejected"]
        assert written.where("outcome = 'kept'").count() == r["rows_kept"]
        assert rejected.where("reject_reason IS NULL OR table_name IS NULL").count() == 0


def test_command_line_writes_versions(spark, sf0001, capsys):
    from funnelcast.__main__ import main, resolve

    out = scratch()
    ck = spark.sparkContext.getCheckpointDir()
    args = ["audits.spend_duplicates", "--data", sf0001, "--out", f"{out}/t"]
    if ck:
        args += ["--conf", f"spark.checkpoint.dir={ck}"]
    main(args)
    assert "wrote version 1" in capsys.readouterr().out
    import pytest

    with pytest.raises(SystemExit):
        resolve("audits._facts")
    with pytest.raises(SystemExit):
        resolve("os.system")
    # The caller's session is left running.
    assert spark.range(1).count() == 1
