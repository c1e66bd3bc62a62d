"""Alerts for bags that were handed in for a flight but not on it when it left.

The state of a flight holds when it left and every scan of its bags. A late record may show that the flight left
earlier, or that a bag was loaded in time, so each new record is judged with all others of its bag, whatever order they
come in. An alert that no longer holds is withdrawn by a later emission.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from changeflow.functions.keys import flight_key
from changeflow.functions.times import utc_instant
from changeflow.operators.quarantine import valid_records
from changeflow.streaming.runner import BatchFolders, fold_last, read_batches, run_keyed

SCAN = ["scanned", "trackingId", "airportCode", "location", "status"]
SCAN_TYPE = "scanned long, trackingId string, airportCode string, location string, status string"
#: Without ``scanned`` the alert is withdrawn. Times are microseconds since 1970.
ALERT = f"baggageId string, flight_key string, departed long, {SCAN_TYPE}"
ALERT_COLUMNS = ["baggageId", "flight_key", "departed", *SCAN]
LOADED = "LOADED_ON_FLIGHT"


class FlightBags(StatefulProcessor):
    """Keeps one flight's departure and its bags' scans, and emits the alerts that a new record changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.departed = handle.getValueState("departed", "at long")
        self.scans = handle.getMapState("scans", f"baggageId string, {SCAN_TYPE}", "known boolean")
        self.alerts = handle.getMapState("alerts", "baggageId string", SCAN_TYPE + ", departed long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        times = [int(t) for t in new["departed"].dropna()]
        if self.departed.exists():
            times.append(self.departed.get()[0])
        if times:
            self.departed.update((min(times),))
        for bag, scanned, *rest in new.loc[new["baggageId"].notna(), ["baggageId", *SCAN]].itertuples(index=False, name=None):
            self.scans.updateValue((bag, int(scanned), *rest), (True,))
        if times:
            changed = self.changes(key[0], min(times))
            if changed:
                yield pd.DataFrame(changed, columns=ALERT_COLUMNS).astype({"scanned": "Int64"})

    def changes(self, flight: str, departed: int) -> list[tuple]:
        """The alerts that differ from those emitted before."""
        last, loaded = {}, set()
        for (bag, *scan), _ in self.scans.iterator():
            if scan[0] <= departed:
                last[bag] = max(last.get(bag, ()), tuple(scan))
                if scan[-1] == LOADED:
                    loaded.add(bag)
        now = {bag: (*scan, departed) for bag, scan in last.items() if bag not in loaded}
        before = {k[0]: tuple(v) for k, v in self.alerts.iterator()}
        out = []
        for bag in before.keys() - now.keys():
            self.alerts.removeKey((bag,))
            out.append((bag, flight, departed, *[None] * len(SCAN)))
        for bag, alert in now.items():
            if before.get(bag) != alert:
                self.alerts.updateValue((bag,), alert)
                out.append((bag, flight, departed, *alert[:-1]))
        return out

    def close(self) -> None:
        pass


def maintain_left_bags(scans: DataFrame, departures: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Run the bag scans and departure updates into the alert table at ``sink``; resumable."""
    seen = valid_records(scans, "baggage_scans").select(
        flight_key().alias("flight_key"), F.lit(None).cast("long").alias("departed"), "value.baggageId",
        F.unix_micros(utc_instant("value.scanTime")).alias("scanned"), *[f"value.{c}" for c in SCAN[1:]],
    ).where("scanned IS NOT NULL")
    left = valid_records(departures, "departure_updates").where("value.status = 'DEPARTED'").select(
        flight_key().alias("flight_key"), F.unix_micros("ts").alias("departed"))
    records = seen.unionByName(left, allowMissingColumns=True).where("flight_key IS NOT NULL")
    alerts = records.groupBy("flight_key").transformWithStateInPandas(FlightBags(), ALERT, "Append", "None")
    return run_keyed(scans.sparkSession, alerts.writeStream.foreachBatch(BatchFolders(sink)), checkpoint)


def read_left_bags(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that hold: one row for each bag and flight."""
    latest = fold_last(read_batches(spark, sink, StructType.fromDDL(ALERT)), ["baggageId", "flight_key"])
    return latest.where("scanned IS NOT NULL").select(
        "baggageId", "flight_key", F.timestamp_micros("departed").alias("departed_ts"),
        F.timestamp_micros("scanned").alias("scan_ts"), "airportCode", "location", "status")
