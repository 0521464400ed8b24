"""Applying the passenger change feed as a stream, one extract at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hangar.plans.history import applied_extracts, apply_extract, extract_dates
from hangar.sources.store import TableStore
from hangar.specs import Scd2Spec
from hangar.streaming.sinks import read_batches, write_batch


def apply_staged(store: TableStore, name: str, staged: DataFrame, spec: Scd2Spec, date_col: str = "feed_date",
                 ended: bool = False) -> None:
    """Apply the complete extracts among the staged rows, in ascending feed date.

    An extract is complete once rows of a later one have arrived, or when the
    feed has ``ended``. The history's log records applied extracts, so a replay skips them.
    """
    done = {m["feed_date"] for m in applied_extracts(store, name)}
    dates = extract_dates(staged, date_col)
    for d in dates if ended else dates[:-1]:
        if d.isoformat() not in done:
            apply_extract(store, name, staged, d, spec, date_col)


def stream_apply_extracts(source: DataFrame, store: TableStore, name: str, spec: Scd2Spec, location: str,
                          checkpoint: str, date_col: str = "feed_date", trigger: dict | None = None):
    """Apply each extract of the stream to the history in ``store`` (seeded beforehand).

    Arriving rows are staged below ``location`` under their micro-batch's id, so an
    extract may land in several files and micro-batches. Each is applied whole when it is
    complete, with run date = feed date; call ``apply_staged`` with ``ended`` for the last one
    when no more files will come. Rows that arrive after their extract was applied are
    stored in ``<location>/late``.
    """
    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.persist()
        done = [m["feed_date"] for m in applied_extracts(store, name)]
        late = rows[date_col].cast("string").isin(done)
        write_batch(rows.where(late), f"{location}/late", batch_id)
        write_batch(rows, f"{location}/staged", batch_id)
        rows.unpersist()
        apply_staged(store, name, staged_rows(source, location), spec, date_col)

    t = trigger or {"availableNow": True}
    return (source.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", f"{checkpoint}/extracts").trigger(**t).start())


def staged_rows(source: DataFrame, location: str) -> DataFrame:
    """Every row that has arrived so far, with the columns of the feed."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields)
    return read_batches(source.sparkSession, f"{location}/staged", fields).select(*source.columns)
