"""Keyed writes to a relational table over JDBC.

The upsert writes the latest row per key to a staging table with Spark's parallel JDBC writer,
then runs one upsert statement in the database, so re-running it leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidepool.sinks.keyed import latest_per_key_rows


def upsert_statement(table: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """MySQL's upsert from ``staging`` into ``table``, which must have a unique index on ``keys``."""
    cols = ", ".join(columns)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys) or f"{keys[0]} = s.{keys[0]}"
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s ON DUPLICATE KEY UPDATE {sets}"


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: Sequence[str], order: Sequence[str],
                properties: dict[str, str], staging: str | None = None) -> None:
    """Upsert ``df`` into ``table``: the greatest row per key by ``order`` replaces the stored one."""
    latest = latest_per_key_rows(df, keys, order)
    stage = staging or f"{table}_staging"
    latest.write.mode("overwrite").jdbc(url, stage, properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(upsert_statement(table, stage, keys, latest.columns))
        stmt.close()
    finally:
        conn.close()


def jdbc_upsert_stream(stream: DataFrame, url: str, table: str, keys: Sequence[str],
                       order: Sequence[str], properties: dict[str, str], checkpoint_dir: str):
    """Upsert every micro-batch; a replayed batch merges the same rows again and changes nothing."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        jdbc_upsert(batch, url, table, keys, order, properties, staging=f"{table}_staging")

    return (stream.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint_dir).start())
