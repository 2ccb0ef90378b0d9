"""The incremental warehouse load, computed for many batches at once.

Every landed file is one batch, run in arrival order.  Each line takes the
first fate that applies:

1. rejected ``malformed json`` -- not one strict JSON object;
2. rejected ``missing field: event_id`` -- no string event id;
3. duplicate -- its event id was archived by an earlier committed batch or an
   earlier line of this batch;
4. rejected ``missing field: ingested_at`` -- not archived;
5. archived, then rejected by the measure rules, the reference rules (keys
   delivered on or before the landing day), a missing order id or an invalid
   event date; otherwise accepted into the fact.

A batch in which an accepted order id is already in the fact, or is accepted
twice, commits nothing: its lines are neither archived nor counted.

Whether a batch commits depends on which earlier batches committed, but only
through lines that share an event id or an order id with another line.  The
plan therefore classifies every line once, keeps the few lines that share a
key, and settles the commits on those alone: all batches are judged at once,
assuming that those found in conflict by the step before do not commit.  A
verdict depends on earlier batches only, so each step makes at least the next
link of every chain of dependent batches final, and the verdicts are right once
a step changes none.  Independent failures settle together.

Everything is decided on typed fields.  A load that writes the archive and the
quarantine carries the raw text of each line beside them; for other plans the
text joins the fates only where it is asked for.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import rules
from shoplake.functions.text import iso_date_prefix
from shoplake.operators.dimensions import first_delivery
from shoplake.operators.keyed import latest_per_key, spread
from shoplake.session import stored
from shoplake.sources.events import parse_events

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
REJECTED = "rejected"

EARLIER_BATCH = "earlier batch"
SAME_BATCH = "same batch"

FACT_COLUMNS = ("order_id", "event_id", "customer_id", "product_id", "order_date", "status", "revenue", "quantity")
BATCH_COLUMNS = ("source_file", "committed", "received", "inserted", "duplicates", "rejected", "fact_orders")


@dataclass
class PriorState:
    """What earlier committed runs left: archived event ids, fact order ids and counters.

    Ids are a table, or a function that finds those worth reading for the ids of a load.
    """
    archived_ids: DataFrame | Callable[[DataFrame], DataFrame] | None = None      # column event_id
    fact_order_ids: DataFrame | Callable[[DataFrame], DataFrame] | None = None    # column order_id
    fact_rows: int = 0
    last_run_id: int = 0


@dataclass
class LoadOutcome:
    """Per-line fates, per-batch rows and conflicts of one load over many batches."""
    landed: DataFrame       # the lines as landed, with their text
    lines: DataFrame        # every line by arrival: typed fields, fate, reason, archived, committed,
                            # and acceptable: whether it passes every rule, also as a duplicate;
                            # payload, the text, if the load carries it (null for events archived by earlier loads)
    batches: DataFrame      # one row per batch, BATCH_COLUMNS plus batch_start and run_id
    # A load that goes on from stored fates does not have these two.
    conflicts: DataFrame | None = None    # lines that stopped their batch from committing
    failed_batches: DataFrame | None = None  # source_file and batch_start of every batch that commits nothing


def classify_lines(lines: DataFrame, customer_master: DataFrame, product_master: DataFrame,
                   known_by: Column | None = None, carry_text: bool = False) -> DataFrame:
    """Typed fields of every line and the parts of its fate that do not depend on other lines.

    A key counts as known if it was delivered by the day ``known_by``, the landing day by default.
    Lines may come parsed already.
    ``reason`` is the reject reason if the line is no duplicate, ``archivable`` says
    whether it is archived then, and ``acceptable`` whether it passes every rule.
    With ``carry_text`` the line itself stays, as ``payload``.
    """
    parsed = lines if "parsed" in lines.columns else parse_events(spread(lines, "arrival"))
    has_id = F.coalesce(F.col("t_event_id") == "string", F.lit(False))
    own = parsed.select(
        "arrival", "landing_date", "source_file", "line_no", "event_id", "order_id", "customer_id", "product_id", "ingested_at", "status",
        iso_date_prefix(F.col("event_time")).alias("order_date"), F.col("v_revenue").alias("revenue"), F.col("v_quantity").alias("quantity"),
        "t_customer_id", "t_product_id", has_id.alias("has_id"), (has_id & rules.present("ingested_at")).alias("archivable"),
        F.when(~F.col("parsed"), rules.MALFORMED).when(~has_id, rules.missing_field("event_id"))
        .when(rules.absent("ingested_at"), rules.missing_field("ingested_at")).otherwise(rules.warehouse_measure_reason()).alias("_first"),
        F.coalesce(rules.order_id_reason(), rules.event_time_reason()).alias("_last"), *([F.col("line").alias("payload")] if carry_text else []))
    known = (own.join(first_delivery(customer_master, "customer_id", "_customer_since"), "customer_id", "left")
             .join(first_delivery(product_master, "product_id", "_product_since"), "product_id", "left"))
    day = F.col("landing_date") if known_by is None else known_by
    reason = F.coalesce("_first", rules.reference_reason(F.col("_customer_since") <= day, F.col("_product_since") <= day), "_last")
    return (known.withColumn("reason", reason).withColumn("acceptable", F.col("reason").isNull())
            .drop("_first", "_last", "_customer_since", "_product_since", "t_customer_id", "t_product_id"))


def _with_known(classified: DataFrame, prior: PriorState) -> DataFrame:
    """Mark as ``known`` the lines whose event id an earlier load archived.

    They are duplicates whichever batches commit, so that only the others need settling.
    """
    before = prior.archived_ids
    if before is None:
        return classified.withColumn("known", F.lit(False))
    if callable(before):
        before = before(classified.filter("has_id").select("event_id"))
    # Stored ids can be joined in parts when one event id has very many lines.
    seen = stored(before.select("event_id").distinct(), "archived-ids").withColumn("known", F.lit(True))
    marked = classified.join(seen, "event_id", "left")
    marked = marked.withColumn("known", F.coalesce("known", F.lit(False)))
    if "payload" in marked.columns:  # a known event is stored already
        marked = marked.withColumn("payload", F.when(~F.col("known"), F.col("payload")))
    return stored(marked, "marked-lines")


_SHARED_COLUMNS = ("arrival", "source_file", "batch_start", "event_id", "order_id", "has_id", "archivable",
                   "acceptable", "prior_fact")


def _shared_lines(marked: DataFrame, prior: PriorState) -> DataFrame:
    """The lines not known whose event id or accepted order id another of them, or an order of an earlier load, has too."""
    fresh = marked.filter("not known")
    count = lambda key, wanted: fresh.filter(wanted).groupBy(key).agg(F.count("*").alias("_n"))
    # Few keys occur again.  Once they are stored, their size is known and all lines need not be shuffled to find them.
    ids = stored(count("event_id", "has_id").filter("_n > 1").select("event_id", F.lit(True).alias("_event_id")), "shared-event-ids")
    orders, before = count("order_id", "acceptable"), prior.fact_order_ids
    if before is None:
        orders = orders.withColumn("_in_fact", F.lit(False))
    else:
        if callable(before):
            before = before(orders.select("order_id"))
        # The ids of this load pick theirs from the history, which is read once and not regrouped.
        held = before.select("order_id").join(orders.select("order_id"), "order_id", "left_semi").distinct()
        orders = orders.join(held.withColumn("_in_fact", F.lit(True)), "order_id", "left")
    orders = stored(orders.filter("_n > 1 or _in_fact").select("order_id", F.lit(True).alias("_order_id"), "_in_fact"), "shared-order-ids")
    starts = marked.groupBy("source_file").agg(F.min("arrival").alias("batch_start"))
    shared = fresh.join(ids, "event_id", "left").join(orders, "order_id", "left").filter(
        (F.col("has_id") & F.col("_event_id")) | (F.col("acceptable") & F.col("_order_id")))
    return (shared.withColumn("prior_fact", F.col("acceptable") & F.coalesce("_in_fact", F.lit(False)))
            .join(starts, "source_file").select(*_SHARED_COLUMNS))


def _evaluate(shared: DataFrame, failed: DataFrame | None) -> DataFrame:
    """Duplicates, acceptance and conflicts of shared lines, assuming all batches but ``failed`` commit.

    A line of a failed batch is judged as if its own batch were running, so its
    conflicts are those that made the batch fail.
    """
    s = shared.withColumn("committed", F.lit(True)) if failed is None else (
        shared.join(failed.select("batch_start", F.lit(True).alias("_failed")), "batch_start", "left")
        .withColumn("committed", F.col("_failed").isNull()).drop("_failed"))
    arch = s.filter("archivable")
    kept_here = arch.groupBy("event_id", "batch_start").agg(F.min("arrival").alias("_kept_here"))
    kept_done = arch.filter("committed").groupBy("event_id").agg(F.min("arrival").alias("_kept_done"))
    s = s.join(kept_here, ["event_id", "batch_start"], "left").join(kept_done, "event_id", "left")
    s = s.withColumn("dup", F.col("has_id") & F.coalesce(
        F.least("_kept_here", "_kept_done") < F.col("arrival"), F.lit(False)))
    s = s.withColumn("accepted", F.col("acceptable") & ~F.col("dup"))
    acc = s.filter("accepted")
    first_done = acc.filter("committed").groupBy("order_id").agg(F.min("arrival").alias("_first_done"))
    first_here = acc.groupBy("order_id", "batch_start").agg(F.min("arrival").alias("_first_here"))
    s = s.join(first_done, "order_id", "left").join(first_here, ["order_id", "batch_start"], "left")
    conflict = (F.when(F.col("accepted") & (F.col("prior_fact") | (F.col("_first_done") < F.col("batch_start"))),
                       EARLIER_BATCH)
                .when(F.col("accepted") & (F.col("_first_here") < F.col("arrival")), SAME_BATCH))
    return s.withColumn("conflict", conflict).select(
        "arrival", "source_file", "batch_start", "event_id", "order_id", "committed", "dup", "conflict")


def settle_batches(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle which batches commit; returns the verdicts on shared lines and the failed batches.

    A step keeps one row for each batch that has shared lines.
    """
    failed = None
    while True:
        verdict = _evaluate(shared, failed)
        batches = stored(verdict.groupBy("source_file", "batch_start").agg(
            F.bool_or("committed").alias("assumed"), (F.count("conflict") == 0).alias("commits")), "settled-batches")
        if batches.filter("assumed <> commits").isEmpty():
            return verdict, batches.filter("not commits").select("source_file", "batch_start")
        failed = batches.filter("not commits").select("batch_start")


def run_batches(lines: DataFrame, customer_master: DataFrame, product_master: DataFrame,
                prior: PriorState | None = None, carry_text: bool = False) -> LoadOutcome:
    """Classify and settle every batch in ``lines``; no table of the load is written.

    ``carry_text`` is for loads that keep the text of most lines: it is stored once
    with the typed fields, and need not be looked up by arrival.
    """
    prior = prior or PriorState()
    classified = stored(classify_lines(lines, customer_master, product_master, None, carry_text), "classified-lines")
    marked = _with_known(classified, prior)
    verdict, failed = settle_batches(stored(_shared_lines(marked, prior), "shared-lines"))
    repeats = stored(verdict.filter("dup").select("arrival", "dup"), "repeats")
    fates = (marked.join(repeats, "arrival", "left")
             .join(failed.select("source_file", F.lit(True).alias("_failed")), "source_file", "left"))
    dup = F.col("known") | F.col("dup").isNotNull()
    fates = (fates.withColumn("committed", F.col("_failed").isNull())
             .withColumn("fate", F.when(dup, DUPLICATE).when(F.col("acceptable"), ACCEPTED).otherwise(REJECTED))
             .withColumn("archived", F.col("archivable") & ~dup).withColumn("reason", F.when(~dup, F.col("reason")))
             .drop("dup", "known", "_failed", "has_id", "archivable"))
    conflicts = verdict.filter("conflict is not null").select("arrival", "source_file", "order_id", "event_id", "conflict")
    return LoadOutcome(lines, fates, batch_rows(fates, prior), conflicts, failed)


def batch_rows(fates: DataFrame, prior: PriorState) -> DataFrame:
    """What each batch brought, by the fates of its lines."""
    per = fates.groupBy("source_file", "committed").agg(
        F.min("arrival").alias("batch_start"), F.max("landing_date").alias("landing_date"),
        F.count("*").alias("received"),
        F.count_if(F.col("fate") == ACCEPTED).alias("_inserted"),
        F.count_if(F.col("fate") == DUPLICATE).alias("_duplicates"),
        F.count_if(F.col("fate") == REJECTED).alias("_rejected"))
    keep = F.col("committed")
    per = (per.withColumn("inserted", F.when(keep, F.col("_inserted")))
              .withColumn("duplicates", F.when(keep, F.col("_duplicates")))
              .withColumn("rejected", F.when(keep, F.col("_rejected"))))
    # One row per batch: an unpartitioned window over batches is small.
    order = _batch_window()
    per = (per.withColumn("fact_orders", F.lit(prior.fact_rows).cast("bigint")
                          + F.sum(F.coalesce("inserted", F.lit(0))).over(order))
              .withColumn("run_id", F.when(keep, F.lit(prior.last_run_id).cast("bigint")
                                           + F.sum(F.when(keep, 1).otherwise(0)).over(order))))
    return per.select(*BATCH_COLUMNS, "batch_start", "run_id", "landing_date")


def _batch_window():
    return Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)


# ---------------------------------------------------------------- result tables

def fact_rows(load: LoadOutcome, *more: str) -> DataFrame:
    """Accepted lines of committed batches as fact rows, with their landing day and the columns ``more`` of the lines."""
    return load.lines.filter(F.col("committed") & (F.col("fate") == ACCEPTED)).select(*FACT_COLUMNS, "landing_date", "arrival", *more)


def with_text(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the text of each line as ``payload``, where it is not there yet."""
    if "payload" in rows.columns:
        return rows
    return rows.join(landed.select("arrival", F.col("line").alias("payload")), "arrival")


def quarantine_key() -> Column:
    place = F.concat(F.lit("line-"), "source_file", F.lit(":"), F.col("line_no").cast("string"))
    return F.coalesce("event_id", place)


def _carried(load: LoadOutcome) -> list[str]:
    return [c for c in load.lines.columns if c == "payload"]


def archive_rows(load: LoadOutcome) -> DataFrame:
    """First stored copy of each event id: archived lines of committed batches."""
    kept = load.lines.filter(F.col("committed") & F.col("archived")).select("arrival", "event_id", "ingested_at", *_carried(load))
    return with_text(load.landed, kept).select("event_id", "payload", "ingested_at", "arrival")


def reject_rows(load: LoadOutcome) -> DataFrame:
    """Rejected lines of committed batches, keyed for the quarantine."""
    rejected = load.lines.filter(F.col("committed") & (F.col("fate") == REJECTED)).select(
        "arrival", quarantine_key().alias("event_id"), "reason", "landing_date", *_carried(load))
    return with_text(load.landed, rejected).select("event_id", "reason", "payload", "arrival", "landing_date")


def quarantine_view(rejects: DataFrame) -> DataFrame:
    """One row per quarantine key; the rejected line with the largest arrival wins."""
    return latest_per_key(rejects, "event_id", ["arrival"])
