"""The stored pair table: snapshots plus per-batch deltas on shared storage.

Parquet files cannot be updated in place, so a stored table is a folder of
immutable pieces, written by ordinary Spark jobs and never deleted:

``<root>/g<NNNN>/``
    a generation; a rebuild starts a new one and earlier generations are
    ignored (their bytes count as reclaimable).
``<gen>/deltas/<batch_id>/<attempt>/``
    the pair increments of one batch (a backfill range, a stream micro-batch,
    a fold of newer history). Each attempt writes a fresh folder; an attempt
    counts once Spark has committed it (``_SUCCESS``). A batch id that is
    committed or absorbed is never applied again, so replays are harmless.
``<gen>/snapshots/<version>-<attempt>/``
    a full table (``data/``) plus the batch ids it absorbed (``absorbed``).
    Prune, purge, compaction and rebuild write snapshots.
``<gen>/meta/``, ``<gen>/reports/<kind>/``, ``<gen>/checkpoints/<name>/``
    small records (cutover, backfill state), job reports as JSON lines, and
    streaming checkpoints. Jobs may keep other folders of their own beside them.

Reading folds the latest committed snapshot with the committed deltas it has
not absorbed, by (sum of counts, latest time). Only Hadoop file-system
listings and tiny text records go through the driver; table rows never do.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators.pairs import PAIR_COLUMNS, fold_pairs
from copurchase.sources.shop import PAIRS_SCHEMA, empty_pairs

SUCCESS = "_SUCCESS"


class Superseded(RuntimeError):
    """A writer is bound to a generation that a rebuild has replaced."""


@dataclass(frozen=True)
class TableState:
    """What a reader saw: the snapshot it started from and the deltas on top."""

    generation: str
    snapshot: str | None
    absorbed: frozenset = field(default_factory=frozenset)
    pending: tuple = ()  # (batch_id, attempt path) of committed, unabsorbed deltas

    @property
    def applied(self) -> frozenset:
        return self.absorbed | {batch for batch, _ in self.pending}


class PairTable:
    """A stored pair table at ``root`` (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file-system helpers -------------------------------------------------
    def _path(self, path: str):
        return self._Path(path)

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(str(status.getPath().getName()) for status in self._fs.listStatus(self._path(path)))

    def _size(self, path: str) -> int:
        if not self._exists(path):
            return 0
        return int(self._fs.getContentSummary(self._path(path)).getLength())

    def _write_text(self, path: str, text: str) -> None:
        """Write a small record atomically: a hidden temporary file, renamed."""
        target = self._path(path)
        temporary = self._path(f"{path.rsplit('/', 1)[0]}/.tmp-{uuid.uuid4().hex}")
        stream = self._fs.create(temporary, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not self._fs.rename(temporary, target):
            raise OSError(f"could not commit {path}")

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return str(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    # -- generations ---------------------------------------------------------
    def generation(self) -> str:
        """The current generation: the highest started one (``g0001`` first)."""
        started = [g for g in self._children(self.root) if g.startswith("g") and self._exists(f"{self.root}/{g}/meta/started")]
        return started[-1] if started else "g0001"

    def _gen(self, generation: str | None = None) -> str:
        return f"{self.root}/{generation or self.generation()}"

    def new_generation(self) -> str:
        """Start an empty generation; earlier data and progress are ignored."""
        current = self.generation()
        number = int(current[1:]) + (1 if self._exists(f"{self.root}/{current}/meta/started") else 0)
        name = f"g{number:04d}"
        self._fs.mkdirs(self._path(f"{self.root}/{name}/meta"))
        self._write_text(f"{self.root}/{name}/meta/started", _now())
        return name

    def _ensure_started(self) -> str:
        """The current generation, started if the table is new."""
        generation = self.generation()
        if not self._exists(f"{self.root}/{generation}/meta/started"):
            self._fs.mkdirs(self._path(f"{self.root}/{generation}/meta"))
            self._write_text(f"{self.root}/{generation}/meta/started", _now())
        return generation

    # -- state ---------------------------------------------------------------
    def _committed_attempt(self, folder: str) -> str | None:
        for attempt in self._children(folder):
            if self._exists(f"{folder}/{attempt}/{SUCCESS}"):
                return f"{folder}/{attempt}"
        return None

    def committed_batches(self, generation: str | None = None, skip: frozenset = frozenset()) -> dict[str, str]:
        """Committed delta batch ids and the attempt folder that holds each;
        batch ids in ``skip`` (already absorbed) are not probed."""
        deltas = f"{self._gen(generation)}/deltas"
        found = {}
        for batch in self._children(deltas):
            if batch in skip:
                continue
            attempt = self._committed_attempt(f"{deltas}/{batch}")
            if attempt:
                found[batch] = attempt
        return found

    def _latest_snapshot(self, generation: str) -> tuple[str | None, frozenset]:
        """The newest committed snapshot of a generation and what it absorbed."""
        snapshots = f"{self._gen(generation)}/snapshots"
        for name in reversed(self._children(snapshots)):
            folder = f"{snapshots}/{name}"
            if self._exists(f"{folder}/data/{SUCCESS}") and self._exists(f"{folder}/absorbed"):
                return folder, frozenset(b for b in self._read_text(f"{folder}/absorbed").splitlines() if b)
        return None, frozenset()

    def state(self) -> TableState:
        generation = self.generation()
        snapshot, absorbed = self._latest_snapshot(generation)
        pending = tuple(sorted(self.committed_batches(generation, skip=absorbed).items()))
        return TableState(generation, snapshot, absorbed, pending)

    def bind(self) -> str:
        """The generation that a long-running writer should pass to ``upsert``."""
        return self._ensure_started()

    def applied(self, batch_id: str) -> bool:
        """Whether a batch id is committed or absorbed, checking only that
        batch's folder and the newest snapshot (not every delta)."""
        generation = self.generation()
        if self._committed_attempt(f"{self._gen(generation)}/deltas/{batch_id}"):
            return True
        return batch_id in self._latest_snapshot(generation)[1]

    def exists(self) -> bool:
        state = self.state()
        return state.snapshot is not None or bool(state.pending)

    # -- reading -------------------------------------------------------------
    def read(self, state: TableState | None = None, product_ids=None) -> DataFrame:
        """The table as of ``state`` (default: now). With ``product_ids`` (a
        short list), only those anchors' rows: the filter reaches every
        scan, and sorted snapshots let it skip most files and row groups."""
        state = state or self.state()
        parts = []
        if state.snapshot:
            parts.append(self.spark.read.schema(PAIRS_SCHEMA).parquet(f"{state.snapshot}/data"))
        if state.pending:
            # all pending deltas in one scan, however many micro-batches wrote them
            parts.append(self.spark.read.schema(PAIRS_SCHEMA).parquet(*[path for _, path in state.pending]))
        if product_ids is not None:
            wanted = [int(p) for p in product_ids]
            parts = [part.where(F.col("product_id").isin(wanted)) for part in parts]
        if not parts:
            return empty_pairs(self.spark)
        pieces = (1 if state.snapshot else 0) + len(state.pending)
        if pieces == 1:
            return parts[0]
        return fold_pairs(reduce(DataFrame.unionByName, parts))

    # -- writing -------------------------------------------------------------
    def upsert(self, delta: DataFrame, batch_id: str, generation: str | None = None) -> bool:
        """Add a batch of pair increments under ``batch_id``.

        Returns False, writing nothing, when the batch was already committed
        or absorbed into a snapshot; a retry after a failed attempt writes a
        fresh attempt folder, so the batch counts exactly once. A writer bound
        to a ``generation`` gets ``Superseded`` once a rebuild has started another.
        """
        _check_batch_id(batch_id)
        current = self._ensure_started()
        if generation not in (None, current):
            raise Superseded(f"{self.root} was rebuilt: {current} has replaced {generation}")
        if self.applied(batch_id):
            return False
        folder = f"{self._gen(current)}/deltas/{batch_id}/{_attempt()}"
        delta.select(*PAIR_COLUMNS).write.parquet(folder)
        return True

    def write_snapshot(self, table: DataFrame, state: TableState, sort: bool = True, marks: frozenset = frozenset()) -> str:
        """Write ``table`` as the new full table, absorbing what ``state`` saw.
        ``marks`` are further batch ids that count as applied from then on, so
        that a job can record its end in the same commit.

        Rows are range-partitioned and sorted by anchor so that reads of a
        few anchors skip most files and row groups. Range partitioning
        samples its input before the write; the input is persisted (memory,
        spilling to disk) so that its plan runs once, not twice.
        """
        generation = self._ensure_started() if state.generation == self.generation() else state.generation
        snapshots = f"{self.root}/{generation}/snapshots"
        version = len(self._children(snapshots)) + 1
        folder = f"{snapshots}/{version:08d}-{_attempt()}"
        self._fs.mkdirs(self._path(folder))
        self._write_text(f"{folder}/absorbed", "\n".join(sorted(state.applied | marks)) + "\n")
        out = table.select(*PAIR_COLUMNS)
        if not sort:
            out.write.parquet(f"{folder}/data")
            return folder
        staged = out.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            staged.repartitionByRange("product_id").sortWithinPartitions("product_id", "other_id").write.parquet(
                f"{folder}/data"
            )
        finally:
            staged.unpersist()
        return folder

    def import_table(self, table: DataFrame) -> str:
        """Store an existing pair table (for example one kept by another
        system) as the first snapshot. Its origin is unknown, so a later
        backfill marks itself done instead of counting history again."""
        if self.exists():
            raise ValueError(f"a pair table already exists at {self.root}")
        self.set_meta("origin", "imported")
        return self.write_snapshot(table, self.state())

    def ensure(self) -> bool:
        """Create an empty table when none exists; never touch an existing
        one. Returns True when it created the table."""
        if self.exists():
            return False
        state = self.state()
        self.write_snapshot(empty_pairs(self.spark), state, sort=False)
        return True

    # -- records and sizes ---------------------------------------------------
    def meta(self, key: str) -> str | None:
        path = f"{self._gen()}/meta/{key}"
        return self._read_text(path) if self._exists(path) else None

    def set_meta(self, key: str, value: str) -> None:
        """Record a small fact once (first writer wins)."""
        self._ensure_started()
        path = f"{self._gen()}/meta/{key}"
        if not self._exists(path):
            self._write_text(path, value)

    def pin_cutover(self, order_id: int) -> int:
        """Pin the order id splitting backfill (ids up to it) from capture
        (ids above it). Pin it before either side starts; the first pin wins.
        Returns the pinned value."""
        self.set_meta("cutover", str(int(order_id)))
        return int(self.meta("cutover"))

    def record(self, kind: str, values: dict) -> None:
        """Append one JSON report line under ``reports/<kind>/``."""
        self._ensure_started()
        folder = f"{self._gen()}/reports/{kind}"
        self._fs.mkdirs(self._path(folder))
        row = {"ts": _now(), **values}
        self._write_text(f"{folder}/{_now_compact()}-{uuid.uuid4().hex[:8]}.json", json.dumps(row) + "\n")

    def reports(self, kind: str) -> DataFrame:
        """The records of one kind of job (``prune``, ``purge``, ``compact``)."""
        return self.spark.read.json(f"{self._gen()}/reports/{kind}")

    def history(self) -> DataFrame:
        """Every job record of the current generation, oldest first, with its
        kind; fields a kind does not record are null."""
        kinds = [k for k in self._children(f"{self._gen()}/reports") if not k.startswith((".", "_"))]
        frames = [self.reports(kind).withColumn("kind", F.lit(kind)) for kind in kinds]
        if not frames:
            return self.spark.createDataFrame([], "kind string, ts string")
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        return merged.withColumn("ts", F.to_timestamp("ts")).orderBy("ts", "kind")

    def folder(self, name: str, generation: str | None = None) -> str:
        """A folder of its own for a job that keeps something beside the table."""
        return f"{self._gen(generation)}/{name}"

    def checkpoint(self, name: str, generation: str | None = None) -> str:
        return self.folder(f"checkpoints/{name}", generation)

    def batch(self, batch_id: str) -> DataFrame:
        """The increments that one batch brought, also when a snapshot has absorbed them."""
        attempt = self._committed_attempt(self.folder(f"deltas/{batch_id}"))
        return self.spark.read.schema(PAIRS_SCHEMA).parquet(attempt) if attempt else empty_pairs(self.spark)

    def live_bytes(self, state: TableState | None = None) -> int:
        state = state or self.state()
        total = self._size(state.snapshot) if state.snapshot else 0
        return total + sum(self._size(path) for _, path in state.pending)

    def storage_stats(self) -> dict:
        """Bytes the current table reads, and bytes held by superseded pieces
        (older snapshots, absorbed or abandoned delta attempts, older
        generations) that an operator may reclaim."""
        state = self.state()
        live = self.live_bytes(state)
        data = 0
        for generation in self._children(self.root):
            data += self._size(f"{self.root}/{generation}/snapshots") + self._size(f"{self.root}/{generation}/deltas")
        return {
            "live_bytes": live,
            "reclaimable_bytes": max(data - live, 0),
            "snapshot": state.snapshot or "",
            "pending_batches": len(state.pending),
        }


def _attempt() -> str:
    return f"attempt-{_now_compact()}-{uuid.uuid4().hex[:8]}"


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def _now_compact() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _check_batch_id(batch_id: str) -> None:
    if not batch_id or any(c in batch_id for c in "/\\\n") or batch_id.startswith((".", "_")):
        raise ValueError(f"unusable batch id {batch_id!r}")

