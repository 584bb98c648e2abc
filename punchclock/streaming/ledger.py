"""Exactly-once bookkeeping for ``foreachBatch`` sinks without deleting anything.

Each micro-batch writes every output table into a fresh attempt folder
``<root>/<table>/batch=<id>/attempt=<uuid>``, then records the attempt in a commit marker
``<root>/_commits/batch=<id>.json``. Each marker also lists the attempts before it, so that
the newest one tells all. A batch that already has a marker is skipped when it
is replayed after a restart, and readers take only the attempt named by each marker, so a
crash between writing and committing leaves an orphan folder that nobody reads.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/batch={batch_id:012d}.json"

    def is_committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._Path(self._marker(batch_id)))

    def new_attempt(self, batch_id: int) -> str:
        return f"batch={batch_id:012d}/attempt={uuid.uuid4().hex}"

    def table_path(self, table: str, attempt: str) -> str:
        return f"{self.root}/{table}/{attempt}"

    def commit(self, batch_id: int, attempt: str, tables: list[str], state: dict | None = None) -> None:
        """Atomically publish the batch: write the marker under a temporary name, rename."""
        attempts = [*self.newest()["attempts"], {"attempt": attempt, "tables": tables}]
        body = json.dumps({"batch_id": batch_id, "attempts": attempts, "state": state or {}})
        final = self._Path(self._marker(batch_id))
        tmp = self._Path(f"{self.root}/_commits/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        out.write(bytearray(body.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not commit batch {batch_id}")

    def newest(self) -> dict:
        """The newest marker: attempts in order of their batches, and the state after them."""
        folder = self._Path(f"{self.root}/_commits")
        found = [s.getPath() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        markers = [p for p in found if p.getName().startswith("batch=")]
        if not markers:
            return {"attempts": [], "state": {}}
        jvm = self.spark._jvm
        stream = self._fs.open(max(markers, key=lambda p: p.getName()))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
        reader.close()
        return json.loads(text)

    def last_state(self) -> dict:
        return self.newest()["state"]

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Union of the committed attempts of a table (empty frame when none)."""
        paths = [self.table_path(table, c["attempt"]) for c in self.newest()["attempts"] if table in c["tables"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def changes_to_combine(self, table: str) -> list[str]:
        """Folders that together hold a table kept as changes: its last whole copy and what followed."""
        paths: list[str] = []
        for c in self.newest()["attempts"]:
            if f"{table}_whole" in c["tables"]:
                paths = [self.table_path(f"{table}_whole", c["attempt"])]
            elif table in c["tables"]:
                paths.append(self.table_path(table, c["attempt"]))
        return paths

    def read_changes(self, table: str, schema: StructType) -> DataFrame:
        """All rows to combine for a table kept as changes (empty frame when none)."""
        paths = self.changes_to_combine(table)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
