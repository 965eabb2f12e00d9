"""Ingest raw polls, writing at most one telemetry row per area and hour, and one run log row per poll."""

import logging
import time
import uuid
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, contains, count, count_if, isnotnull, lit

from carbonmix.functions.clock import utc_day
from carbonmix.operators.outcomes import (
    select_hourly_candidates,
    evaluate_polls,
    compute_run_outcomes,
    to_telemetry,
)
from carbonmix.operators.quality import CHECKS
from carbonmix.operators.responses import RetryPolicy, build_polls_from_responses
from carbonmix.schemas import RUN_KEY, TELEMETRY_SCHEMA
from carbonmix.sources import landing
from carbonmix.sources.files import Materialize, scratch_space
from carbonmix.sources.parquet_table import ParquetTable
from carbonmix.sources.store import Store
from carbonmix.sources.tables import Table, collect_days, create_empty_df

log = logging.getLogger(__name__)


class StoreWriteError(RuntimeError):
    """Writing to the store failed. The load is safe to retry."""


class RunLogWriteError(StoreWriteError):
    """Writing to the run log failed. The telemetry write may or may not have succeeded."""


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load handles data quality issues.

    By default, a poll that fails a check is reported but still stored. Setting a `quarantine` table enables strict
    mode: invalid polls are quarantined instead of filling their hour, as are polls that cannot be decoded or stored.
    `convert_offset` stores a timestamp with a zone offset under its UTC hour instead of its wall-clock hour.
    """

    quarantine: ParquetTable | None = None
    convert_offset: bool = False

    def judge(self, polls: DataFrame) -> DataFrame:
        """Decode and validate the polls using these options."""
        return evaluate_polls(
            polls,
            strict=self.quarantine is not None,
            convert_offset=self.convert_offset,
        )


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. `days` lists the telemetry day partitions that its polls belong to."""

    n_polls: int
    n_undecodable: int
    n_invalid: int
    n_stale: int
    failed_checks: dict[str, int]
    days: list[str]
    rows_inserted: int = 0
    rows_logged: int = 0
    log_error: str | None = None
    n_unreadable_lines: int = 0

    def require_log(self) -> None:
        """Raise `RunLogWriteError` if the run log write failed, for callers that must then retry the load."""
        if self.log_error:
            raise RunLogWriteError(self.log_error)


class PollLoad:
    """A batch of polls from `LoadOptions.judge`, ready to be written to the telemetry table and the run log.

    Response bodies are parsed once. Only the day partitions that the batch touches are read from the store, and
    polls that are already in the run log are skipped.
    """

    def __init__(
        self,
        polls: DataFrame,
        store: Store,
        materialize: Materialize,
        options: LoadOptions = LoadOptions(),
    ):
        self._started = time.monotonic()
        self._store = store
        self._materialize = materialize
        self._quarantine = options.quarantine
        store.ensure_tables()

        observation = Observation()
        evaluated = materialize(
            _observe_load_metrics(polls.dropDuplicates(RUN_KEY), observation)
        )
        metrics = observation.get
        self._run_days = metrics.pop("run_days")
        failed_checks = {check: metrics.pop(check) for check in CHECKS}
        self.report = LoadReport(
            days=sorted(metrics.pop("days")), failed_checks=failed_checks, **metrics
        )

        logged = (
            store.run_log.read(self._run_days)
            .filter("is_final")
            .withColumnRenamed("run_timestamp", "fetched_at")
        )
        self._pending = evaluated.join(logged, RUN_KEY, "left_anti")
        self._claims: DataFrame | None = None

    def append_telemetry(self) -> int:
        """Insert the selected poll for each area and hour not yet stored, and return the number of rows inserted."""
        telemetry = self._store.telemetry
        self._claims = self._materialize(
            select_hourly_candidates(self._pending, telemetry.read(self.report.days))
        )
        return telemetry.append(to_telemetry(self._claims)).n_rows

    def append_run_log(self, refusal: str | None = None) -> int:
        """Log every pending poll and return the number of rows logged. This commits the load, so call it last."""
        if self._claims is None:
            # The lookup of existing hours did not complete, so no poll is known to be stored or a duplicate.
            self._claims = select_hourly_candidates(
                self._pending,
                create_empty_df(self._pending.sparkSession, TELEMETRY_SCHEMA),
            )
            refusal = refusal or "no write was attempted"
        outcomes = compute_run_outcomes(self._pending, self._claims, refusal)
        if self._quarantine is not None:
            self._set_aside(outcomes.filter(isnotnull("failed_step") & col("is_final")))
        elapsed_ms = col("fetch_ms") + int((time.monotonic() - self._started) * 1000)
        return self._store.run_log.append(
            outcomes.withColumn("execution_time_ms", elapsed_ms.try_cast("int"))
        ).n_rows

    def _set_aside(self, failed: DataFrame) -> None:
        quarantine_rows = failed.select(
            *RUN_KEY, "raw.*", "failed_step", col("error_message").alias("reason")
        )
        self._quarantine.append_new(quarantine_rows, RUN_KEY, self._run_days)


def load_polls(
    polls: DataFrame, store: Store, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Decode, validate, store and log the polls. The load is idempotent.

    If the telemetry write fails, the failure is logged for every poll and `StoreWriteError` is raised, or
    `RunLogWriteError` if the run log write also fails. If only the run log write fails, the inserted rows are kept
    and the report has a `log_error`; retrying the load then completes the log.
    """
    return load_judged(options.judge(polls), store, options)


def load_judged(
    polls: DataFrame, store: Store, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Like `load_polls`, for polls already decoded and validated by `options.judge`."""
    with scratch_space(polls.sparkSession) as materialize:
        load = PollLoad(polls, store, materialize, options)
        _log_quality_warnings(load.report)
        try:
            rows_inserted = load.append_telemetry()
        except Exception as error:
            _try_append_run_log(load, refusal=_summarize_error(error)).require_log()
            raise StoreWriteError(_summarize_error(error)) from error
        report = replace(_try_append_run_log(load), rows_inserted=rows_inserted)
    log.info(
        "Stored %d rows and logged %d of %d polls",
        report.rows_inserted,
        report.rows_logged,
        report.n_polls,
    )
    return report


def load_responses(
    responses: DataFrame, store: Store, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Build polls from recorded HTTP attempts and load them."""
    return load_polls(build_polls_from_responses(responses), store, options)


def load_lines(
    lines: DataFrame, store: Store, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load polls from landing file lines. Corrupt records are counted, reported and skipped."""
    observation = Observation()
    is_corrupt = landing.is_corrupt_record()
    observed = lines.observe(observation, count_if(is_corrupt).alias("n_lines"))
    report = load_polls(
        observed.filter(~is_corrupt).drop("unreadable_line"), store, options
    )
    n_corrupt = observation.get["n_lines"] if report.n_polls else lines.count()
    if n_corrupt:
        log.warning("Passed over %d unreadable lines", n_corrupt)
    return replace(report, n_unreadable_lines=n_corrupt)


def load_live_feeds(
    lazy_responses: DataFrame,
    landing_folder: str,
    store: Store,
    attempts: Table | None = None,
    policy: RetryPolicy = RetryPolicy(),
    options: LoadOptions = LoadOptions(),
    fetched_at: datetime | None = None,
) -> LoadReport:
    """Execute the requests from `FeedClient.request_feeds`, write the polls to a new landing subfolder and load them.

    Responses are materialized first, so that later steps and their retries never call the feeds again. They are
    also appended to `attempts` for the feed reliability and retry reports. Each poll takes the timestamp of its last
    intensity request, unless `fetched_at` overrides it for all polls.
    """
    with scratch_space(lazy_responses.sparkSession) as materialize:
        responses = materialize(lazy_responses)
        if attempts is not None:
            attempts.append(responses)
        polls = build_polls_from_responses(responses, policy)
        folder = f"{landing_folder}/polling-{uuid.uuid4().hex}"
        timestamped = (
            polls
            if fetched_at is None
            else polls.withColumn("fetched_at", lit(fetched_at))
        )
        landing.land_polls(timestamped, folder, compress=True)
    return load_lines(
        landing.read_lines(lazy_responses.sparkSession, folder, "fetch_ms bigint"),
        store,
        options,
    )


def _observe_load_metrics(evaluated: DataFrame, observation: Observation) -> DataFrame:
    return evaluated.observe(
        observation,
        count("*").alias("n_polls"),
        count("extract_error").alias("n_undecodable"),
        count_if(~col("is_valid")).alias("n_invalid"),
        count_if("is_stale").alias("n_stale"),
        *(
            count_if(contains("violations", lit(f"{check}:"))).alias(check)
            for check in CHECKS
        ),
        collect_days(utc_day("hour_ts")).alias("days"),
        collect_days(utc_day("fetched_at")).alias("run_days"),
    )


def _log_quality_warnings(report: LoadReport) -> None:
    if report.n_undecodable:
        log.warning(
            "%d of %d polls could not be decoded", report.n_undecodable, report.n_polls
        )
    if report.n_invalid:
        log.warning(
            "%d polls failed a quality check: %s",
            report.n_invalid,
            report.failed_checks,
        )
    if report.n_stale:
        log.warning("%d polls held data more than two hours old", report.n_stale)


def _try_append_run_log(load: PollLoad, refusal: str | None = None) -> LoadReport:
    try:
        return replace(load.report, rows_logged=load.append_run_log(refusal))
    except Exception as error:
        log.exception("The run log could not be written")
        return replace(load.report, log_error=_summarize_error(error))


def _summarize_error(error: Exception) -> str:
    """Return the first line of the error message. The stack trace goes to the application log."""
    return (
        str(getattr(error, "java_exception", error)).partition("\n")[0]
        or type(error).__name__
    )
