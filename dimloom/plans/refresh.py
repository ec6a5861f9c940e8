"""The operational dimension refresh: extract, validate, stage, merge, log.

``DimensionRefresh`` runs one master run per extract, the way a scheduler
would.  The extract is read from its source once, into a new staging copy that
readers do not see yet; row-level rules are checked and a fingerprint is taken
during that write, and repeated keys are looked for in the copy.  A faultless
copy is published as the new staging snapshot; otherwise the whole extract is
refused and the previous snapshot stays current.  The newest staging snapshot
is merged into the newest dimension snapshot with ``scd1_merge``, and the
result is written as a new dimension snapshot.  Each step appends Started and
closing events to the run log.  What a load does to which columns is described
by its ``TableSpec``.

Snapshots record the last extract they include, so a refresh that was
stopped anywhere restarts after the newest published dimension snapshot and
never applies an extract twice.  An extract that was staged but not loaded is
loaded from staging.  A refused extract is tried again once its fingerprint has
changed, that is once it was corrected at its source; if a later extract was
loaded in the meantime, the correction is out of date and left alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.operators.compare import TRACKED
from dimloom.operators.constraints import DUPLICATE_KEY, NULL_KEY, TOO_LONG, enforce_unique, quarantine_reasons, row_measures
from dimloom.operators.merge import scd1_merge
from dimloom.plans.runlog_writer import RunLogWriter, Step
from dimloom.sources.snapshots import Snapshot, SnapshotStopped, SnapshotStore
from dimloom.spec import CUSTOMER, TableSpec, dimension_schema

EXTRACT = "usp_ExtractToStaging"


class ExtractRefused(RuntimeError):
    def __init__(self, extract_id: int, violations: list[str]):
        super().__init__(f"extract {extract_id} refused: {', '.join(violations)}")
        self.violations = violations


class NoStagingSnapshot(RuntimeError):
    pass


@dataclass
class RunResult:
    run_id: int
    extract_id: int | None
    accepted: bool
    rows_staged: int | None = None
    inserts: int | None = None
    updates: int | None = None
    error: str | None = None
    violations: list[str] = field(default_factory=list)


class DimensionRefresh:
    """Folders of one dimension: staging and dimension snapshots, quarantine and run log.

    ``staged`` describes the extracts if they are not rows of the dimension's source themselves.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = CUSTOMER, mode: str = TRACKED, staged: TableSpec | None = None):
        self.spark, self.root, self.spec, self.mode = spark, root.rstrip("/"), spec, mode
        self.staged = staged or spec
        self.master_procedure, self.load_procedure = f"usp_MasterETL_Dim{spec.name}", f"usp_LoadDim{spec.name}"
        self.staging = SnapshotStore(spark, f"{self.root}/staging", self.staged.source_schema)
        self.dimension = SnapshotStore(
            spark, f"{self.root}/dimension", dimension_schema(spec), partition_by=spec.layout, sort_by=(spec.surrogate_key,),
        )
        self.log = RunLogWriter(spark, f"{self.root}/run_log")
        # One snapshot for each refused extract: its offending rows with their reasons, and the fingerprint of all its rows.
        self.quarantine = SnapshotStore(
            spark, f"{self.root}/quarantine",
            T.StructType([*self.staged.source_schema.fields, T.StructField("reasons", T.ArrayType(T.StringType()))]),
        )

    # ---- steps ---------------------------------------------------------------
    def extract_to_staging(self, run_id: int, extract: DataFrame | Callable[[], DataFrame], extract_id: int | None,
                           extracted_at: dt.datetime | None, stop: Callable[[str], None]) -> int:
        step = Step(self.log, run_id, EXTRACT, "Start")
        self.log.flush()
        try:
            rows = extract() if callable(extract) else extract
            copy = self.staging.store(rows, extract_id, row_measures(self.staged))
            stored = self.staging.read(copy)
            labels = [label for label in (NULL_KEY, TOO_LONG) if copy.measures[label]]
            if enforce_unique(stored, self.staged.key, batch=()).limit(1).count():
                labels = [DUPLICATE_KEY, *labels]
            if labels:
                bad = quarantine_reasons(stored, self.staged, batch=()).filter(F.size("reasons") > 0)
                self.quarantine.write(bad, extract_id, details={"fingerprint": copy.measures["fingerprint"]})
                raise ExtractRefused(extract_id, labels)
            # Staging is replaced by publishing the new copy, never truncated in place.
            replace = Step(self.log, run_id, EXTRACT, "Truncate Staging")
            self.log.flush()
            stop("staging_written")
            self.staging.publish(copy, details={"extracted_at": extracted_at.isoformat()})
            replace.success()
            step.success(rows=copy.rows)
            return copy.rows
        except SnapshotStopped:
            raise
        except Exception as e:
            step.failed(str(e))
            raise

    def load_dimension(self, run_id: int, stop: Callable[[str], None], skip_unchanged_write: bool = False):
        step = Step(self.log, run_id, self.load_procedure, "Start")
        self.log.flush()
        try:
            staged = self.newest_staged()
            if staged is None:
                raise NoStagingSnapshot("no staging snapshot to load")
            as_of = dt.datetime.fromisoformat(staged.details["extracted_at"])
            source = self.staging.read(staged)
            if self.spec.source_rows:
                source = self.spec.source_rows(source)
            return self.merge_source(step, source, as_of, staged.last_batch, stop, skip_unchanged_write)
        except SnapshotStopped:
            raise
        except Exception as e:
            step.failed(str(e))
            raise

    def merge_source(self, step: Step, source: DataFrame, as_of: dt.datetime, last_batch: int | None,
                     stop: Callable[[str], None] = lambda point: None, skip_unchanged_write: bool = False) -> tuple[int, int]:
        """Merge source rows into the newest dimension snapshot, write the result as a new one and close ``step``."""
        current = self.dimension.latest()
        max_key = int(current.details.get("max_key", 0)) if current else 0
        result = scd1_merge(self.current_dimension(), source, as_of, self.spec, self.mode, start_key=max_key)
        counts = result.counts().first()
        inserts, updates = int(counts["inserts"]), int(counts["updates"])
        if not (skip_unchanged_write and current is not None and inserts + updates == 0):
            self.dimension.write(
                result.dimension, last_batch=last_batch, details={"as_of": as_of.isoformat(), "max_key": max_key + inserts},
                before_publish=lambda: stop("dimension_written"),
            )
        result.classified.unpersist()
        step.success(rows=inserts + updates, step_name=counts["label"])
        return inserts, updates

    def withdrawn(self) -> set[int]:
        """Extracts that were taken out of the dimension again; no later run loads them."""
        return {s.details["withdrawn"] for s in self.dimension.snapshots() if "withdrawn" in s.details}

    def newest_staged(self) -> Snapshot | None:
        gone = self.withdrawn()
        return next((s for s in reversed(self.staging.snapshots()) if s.last_batch not in gone), None)

    # ---- one master run ----------------------------------------------------------
    def run(self, extract: DataFrame | Callable[[], DataFrame] | None, extract_id: int | None = None, extracted_at: dt.datetime | None = None,
            skip_extract: bool = False, stop: Callable[[str], None] | None = None,
            skip_unchanged_write: bool = False, skip_load: bool = False) -> RunResult:
        """One master run: extract, then load, either of which can be left out.

        Refusal and any other error, a failed read included, log Failed and are raised again.
        """
        stop = stop or (lambda point: None)
        run_id = self.log.next_id()
        master = Step(self.log, run_id, self.master_procedure, "Pipeline Start")
        current: Step | None = None
        result = RunResult(run_id, extract_id, True)
        try:
            if not skip_extract:
                current = Step(self.log, run_id, self.master_procedure, "Step 1: Extract")
                result.rows_staged = self.extract_to_staging(run_id, extract, extract_id, extracted_at, stop)
                current.success()
                stop("extracted")
            if not skip_load:
                current = Step(self.log, run_id, self.master_procedure, "Step 2: Load")
                result.inserts, result.updates = self.load_dimension(run_id, stop, skip_unchanged_write)
                current.success()
            master.success()
            return result
        except SnapshotStopped:
            # The steps it was in stay open in the log.
            raise
        except Exception as e:
            if current is not None and not current.closed:
                current.failed(str(e))
            master.failed(str(e))
            raise
        finally:
            self.log.flush()

    # ---- a whole history -------------------------------------------------------
    def refresh(self, snapshots: DataFrame, stop: Callable[[str], None] | None = None, skip_load: bool = False) -> list[RunResult]:
        """Apply every extract of a table (columns ``extract_id``, ``extracted_at`` and the source's) that is due, in order."""

        def listed() -> list[tuple[int, dt.datetime]]:
            found = snapshots.groupBy("extract_id").agg(F.min("extracted_at").alias("extracted_at"))
            return [(r["extract_id"], r["extracted_at"]) for r in found.collect()]

        return self.refresh_extracts(listed, lambda extract_id: snapshots.filter(F.col("extract_id") == extract_id), stop, skip_load)

    def refresh_extracts(
        self, list_extracts: Callable[[], list[tuple[int, dt.datetime]]], read_extract: Callable[[int], DataFrame],
        stop: Callable[[str], None] | None = None, skip_load: bool = False,
    ) -> list[RunResult]:
        """Apply every extract after the newest published dimension snapshot, in order.

        Each extract is one run; a refused extract fails its run and the next
        extract is tried, while a source that cannot be read fails its run and
        ends the refresh.  With ``skip_load`` the extracts are only staged.
        The list of extracts is one small row per extract.
        """
        results = []
        done, staged, withdrawn = self.dimension.latest(), self.newest_staged(), self.withdrawn()
        after = done.last_batch if done else None
        if staged and (after is None or staged.last_batch > after):
            if not skip_load:
                results.append(self.run(None, staged.last_batch, skip_extract=True, stop=stop))
                results[-1].rows_staged = staged.rows
            after = staged.last_batch
        refused = {s.last_batch: s.details.get("fingerprint") for s in self.quarantine.snapshots()}
        try:
            extracts = sorted(e for e in list_extracts() if (after is None or e[0] > after) and e[0] not in withdrawn)
        except Exception as e:
            self._log_failed_read(e)
            raise
        for eid, extracted_at in extracts:
            try:
                if eid in refused and refused[eid] == self._fingerprint(read_extract(eid)):
                    continue
            except Exception as e:
                self._log_failed_read(e)
                raise
            try:
                results.append(self.run(lambda: read_extract(eid), eid, extracted_at, stop=stop, skip_load=skip_load))
            except ExtractRefused as e:
                results.append(RunResult(-1, eid, False, error=str(e), violations=e.violations))
        return results

    def _fingerprint(self, extract: DataFrame) -> str | None:
        return self.staging.conform(extract).agg(row_measures(self.staged)["fingerprint"]).first()[0]

    def _log_failed_read(self, error: Exception) -> None:
        run_id = self.log.next_id()
        for procedure, name in ((self.master_procedure, "Pipeline Start"), (self.master_procedure, "Step 1: Extract"), (EXTRACT, "Start")):
            Step(self.log, run_id, procedure, name).failed(str(error))
        self.log.flush()

    def current_dimension(self) -> DataFrame:
        snap = self.dimension.latest()
        return self.dimension.read(snap) if snap else self.dimension.empty()
