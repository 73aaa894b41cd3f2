"""The unmatched watch: restarts, order of arrival, and tables of one or several files."""

from __future__ import annotations

from datetime import date

from ledgerloom.sources.tables import BANK_SCHEMA
from ledgerloom.streaming.jobs import stream_unmatched_watch
from ledgerloom.streaming.watch import watch_unmatched


def rows(spark, *found):
    return spark.createDataFrame([(i, date(2024, 1, day), "x", amount) for i, day, amount in found], BANK_SCHEMA).coalesce(1)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_bank_first_then_restart(spark, tmp_path):
    bank, client, checkpoint = (str(tmp_path / n) for n in ("bank", "client", "checkpoint"))
    rows(spark, (1, 1, 5.0), (2, 2, 7.0)).write.parquet(bank)
    rows(spark).write.parquet(client)

    def watch():
        read = lambda path: spark.readStream.schema(BANK_SCHEMA).parquet(path)
        return ids(watch_unmatched(spark, read(bank), read(client), checkpoint))

    assert watch() == [1, 2]
    rows(spark, (1, 3, 5.0), (2, 20, 1.0)).write.mode("append").parquet(client)
    assert watch() == [2]
    rows(spark, (3, 21, 1.0), (4, 22, 9.0)).write.mode("append").parquet(bank)
    assert watch() == [2, 4]
    assert watch() == [2, 4]


def test_table_as_file_or_folder(spark, tmp_path):
    bank = rows(spark, *[(i, 1 + i % 28, float(i % 9)) for i in range(60)])
    client = rows(spark, *[(i, 1 + i * 5 % 28, float(i % 7)) for i in range(30)])
    bank.repartition(3).write.parquet(str(tmp_path / "many" / "bankraw.parquet"))
    client.repartition(2).write.parquet(str(tmp_path / "many" / "clientraw.parquet"))
    (tmp_path / "one").mkdir()
    bank.toPandas().to_parquet(tmp_path / "one" / "bankraw.parquet")
    client.toPandas().to_parquet(tmp_path / "one" / "clientraw.parquet")
    pairs = [(b, c) for b in bank.collect() for c in client.collect()]
    matched = {b.id for b, c in pairs if b.amount == c.amount and abs((b.date - c.date).days) <= 3}
    expected = sorted({b.id for b in bank.collect()} - matched)
    assert ids(stream_unmatched_watch(spark, str(tmp_path / "many"))) == expected
    assert ids(stream_unmatched_watch(spark, str(tmp_path / "one"))) == expected
