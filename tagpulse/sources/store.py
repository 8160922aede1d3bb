"""A versioned store for job state on any Hadoop-compatible file system.

Every run of a job writes its output under a folder no other run uses:
``<root>/<kind>/run=<run_id>/v=<version>/`` where ``version`` is epoch
microseconds (a batch end, or a slot end for slot counters). Only after all
files of a run are written does the job append rows to the commit log
``<root>/_commits`` (itself a Parquet table). Readers see a version only
through the commit log, taking the latest run that committed it, so a
half-written or failed run is never read, and a rerun never overwrites the
data it reads from.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "v"


@dataclass(frozen=True)
class Commit:
    kind: str
    version: int
    run_id: str
    committed_us: int


class StateStore:
    """Versions of several kinds of tables under one root.

    The commit log is read once; a new object sees what other jobs committed since.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None

    def new_run_id(self) -> str:
        return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"

    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def run_path(self, kind: str, run_id: str) -> str:
        return f"{self.root}/{kind}/run={run_id}"

    def commits(self) -> list[Commit]:
        """All commit rows (one small row per kind and version and run)."""
        if self._commits is None:
            try:
                rows = self.spark.read.parquet(self._commit_path()).collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                    raise
                rows = []
            self._commits = [Commit(r["kind"], int(r["v"]), r["run_id"], int(r["committed_us"])) for r in rows]
        return self._commits

    def versions(self, kind: str) -> dict[int, str]:
        """Complete versions of ``kind`` mapped to the run that committed each last."""
        latest: dict[int, Commit] = {}
        for c in self.commits():
            if c.kind == kind and (c.version not in latest or c.committed_us >= latest[c.version].committed_us):
                latest[c.version] = c
        return {v: c.run_id for v, c in sorted(latest.items())}

    def latest_before(self, kind: str, version: int) -> int | None:
        older = [v for v in self.versions(kind) if v < version]
        return max(older) if older else None

    def latest(self, kind: str) -> int | None:
        vs = list(self.versions(kind))
        return max(vs) if vs else None

    def write(self, kind: str, rows: DataFrame, run_id: str, *parts: str) -> None:
        """Write rows carrying a ``v`` column into this run's folder, one folder per version and value of ``parts``.

        A large version is split over several tasks and files.
        """
        by = [VERSION_COLUMN, *parts]
        rows.hint("rebalance", *map(F.col, by)).write.mode("overwrite").option("compression", "zstd").partitionBy(*by).parquet(self.run_path(kind, run_id))

    def write_all(self, tables: dict[str, DataFrame], run_id: str, *others: Callable[[], None], **parts: str) -> None:
        """Write tables of several kinds, and do ``others``, at the same time; ``parts`` names a further folder column for some kinds."""
        jobs = [partial(self.write, kind, rows, run_id, *([parts[kind]] if kind in parts else [])) for kind, rows in tables.items()]
        with ThreadPoolExecutor(len(jobs) + len(others)) as pool:
            for job in [pool.submit(job) for job in (*jobs, *others)]:
                job.result()

    def keep_arrivals(self, stream: str, delivery: int, rows: DataFrame) -> None:
        """Keep the rows of one delivery of a stream (with a ``v`` column); a repeated delivery counts once."""
        run_id = self.new_run_id()
        self.write("arrivals", rows, run_id)
        self.commit([(f"arrivals of {stream}", delivery)], run_id)

    def arrivals(self, schema: str, since: int) -> DataFrame:
        """All kept rows of all streams with ``v`` at or after ``since``."""
        streams = {c.kind for c in self.commits() if c.kind.startswith("arrivals of ")}
        runs = {run for stream in streams for run in self.versions(stream).values()}
        return self._read_runs("arrivals", runs, schema).where(F.col(VERSION_COLUMN) >= since).drop("run", VERSION_COLUMN)

    def commit(self, entries: list[tuple[str, int]], run_id: str) -> None:
        """Mark ``(kind, version)`` pairs of a finished run complete (the last step of a run)."""
        if not entries:
            return
        now = int(time.time() * 1_000_000)
        rows = [(k, int(v), run_id, now) for k, v in entries]
        df = self.spark.createDataFrame(rows, "kind string, v long, run_id string, committed_us long")
        known = self.commits()
        df.coalesce(1).write.mode("append").parquet(self._commit_path())
        known.extend(Commit(*row) for row in rows)

    def _read_runs(self, kind: str, runs: Iterable[str], schema: str, parts: str = "") -> DataFrame:
        """What runs wrote, as one scan however many they are, with ``run`` and ``v``."""
        reader = self.spark.read.schema(f"{schema}, run string, {VERSION_COLUMN} long{parts}").option("basePath", f"{self.root}/{kind}")
        return reader.parquet(*[self.run_path(kind, run) for run in sorted(runs)])

    def read(self, kind: str, version: int, schema: str) -> DataFrame:
        if version not in self.versions(kind):
            raise KeyError(f"no complete version {version} of {kind}")
        return self.read_many(kind, [version], schema)

    def read_run(self, kind: str, run_id: str, schema: str, parts: str = "") -> DataFrame:
        """All versions that one run wrote, with the ``v`` column."""
        return self._read_runs(kind, [run_id], schema, parts).drop("run")

    def read_many(self, kind: str, versions: Iterable[int], schema: str, parts: str = "") -> DataFrame:
        """Complete versions together (missing ones are skipped), with the ``v`` column.

        ``parts`` declares further folder columns, such as ``", day long"``; a
        filter on them keeps Spark from opening the other folders' files.
        """
        runs = self.versions(kind)
        chosen = {v: runs[v] for v in versions if v in runs}
        if not chosen:
            return self.spark.createDataFrame([], f"{schema}, {VERSION_COLUMN} long{parts}")
        committed = F.concat_ws("/", "run", VERSION_COLUMN).isin([f"{run}/{v}" for v, run in chosen.items()])
        return self._read_runs(kind, set(chosen.values()), schema, parts).where(committed).drop("run")
