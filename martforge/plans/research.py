"""Exports of clinical events for research, from the marts as the nightly run left them.

The events have the shape that the OMOP research model loads: visits, conditions,
procedures and drug exposures, one table each. A second export gives the same
events without identity: tokens in place of persons and encounters, and dates that
are shifted by a secret number of days for each person.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.relational import role_lookup
from martforge.plans.changes import read_next_extract
from martforge.plans.charges import CHARGES_LOAD_SQL
from martforge.plans.corrections import load_two_runs
from martforge.plans.diagnoses import DIAGNOSES_LOAD_SQL
from martforge.plans.drugs import DRUGS_WATERMARK_LOAD_SQL, resolve_labels
from martforge.plans.nightly import load_all
from martforge.plans.visits import VISITS_LOAD_SQL
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.schemas import FACILITY, LABELS
from martforge.session import new_work_dir
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources, read_source

EVENT_TYPES = {
    "encounter_key": "string", "person_id": "bigint", "event_date": "date", "source_id": "bigint", "source_code": "string",
    "quantity": "decimal(18,4)", "provider_id": "bigint", "care_site": "string", "unit": "string", "route": "string",
}


def clinical_events(store: MartStore, facility: DataFrame, labels: DataFrame) -> dict[str, DataFrame]:
    """Distinct events of each domain that belong to a loaded visit.

    Charges and diagnoses under a fallback key and drugs without a visit stay out.
    Names and labels that the dictionaries lack are NULL."""
    visits = store.read("visits").where("encounter_key IS NOT NULL")
    keys = visits.select("encounter_key").distinct()

    def events(rows: DataFrame, **columns: str) -> DataFrame:
        columns = {"encounter_key": "encounter_key", "person_id": "pat_id", **columns}
        return rows.select(*[(F.col(columns[name]) if name in columns else F.lit(None)).cast(kind).alias(name)
                             for name, kind in EVENT_TYPES.items()]).distinct()

    def of_visits(mart: str) -> DataFrame:
        return store.read(mart).join(keys, "encounter_key", "left_semi")

    procedures = role_lookup(of_visits("charges"), facility, "fac_id", "fac_name", {"rend_fac_id": "care_site"})
    drugs = resolve_labels(of_visits("drugs"), labels.withColumnRenamed("obd_id", "obs_id"),
                           {"adm_units_id": "unit", "adm_route_id": "route"})
    return {
        "visit": events(visits, event_date="appt_date"),
        "condition": events(of_visits("diagnoses"), event_date="appt_date", source_id="tpg_id", source_code="diag_code"),
        "procedure": events(procedures, event_date="appt_date", source_id="chg_id", source_code="cpt_code",
                            quantity="days_units", provider_id="chg_provider_id", care_site="care_site"),
        "drug": events(drugs, event_date="adm_date", source_id="rxa_set_id", source_code="rxnorm_code", quantity="adm_amount",
                       provider_id="ordering_provider_id", unit="unit", route="route"),
    }


class Tokens:
    """Keyed tokens (HMAC with SHA-256) of column values.

    The key reaches the tasks as data, so it stands in no plan, log or file."""

    def __init__(self, spark: SparkSession, secret: bytes):
        key = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
        pads = spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], "inner binary, outer binary")
        self._inner, self._outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def hexadecimal(self, kind: str, value: Column) -> Column:
        message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
        return F.sha2(F.concat(self._outer, F.unhex(F.sha2(F.concat(self._inner, message), 256))), 256)

    def token(self, kind: str, value: Column) -> Column:
        """64 letters, so that no number can stand in a token by chance."""
        return F.translate(self.hexadecimal(kind, value), "0123456789", "ghijklmnop")

    def number(self, kind: str, value: Column, most: int) -> Column:
        """A number from 1 to ``most``."""
        head = F.conv(F.substring(self.hexadecimal(kind, value), 1, 15), 16, 10).cast("bigint")
        return (F.pmod(head, F.lit(most)) + 1).cast("int")


def without_identity(events: DataFrame, secret: bytes) -> DataFrame:
    """Events with tokens for persons and encounters, and dates moved back by 1 to
    365 days, the same for all events of a person. NULL stays NULL; an event
    without a person has no date. The same secret gives the same tokens and dates."""
    tokens = Tokens(events.sparkSession, secret)
    person = F.col("person_id")
    return events.select(
        tokens.token("person", person).alias("person_token"), tokens.token("encounter", F.col("encounter_key")).alias("encounter_token"),
        F.date_sub("event_date", tokens.number("shift", person, 365)).alias("event_date"),
        "source_code", "quantity", "unit", "route")


def _export(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write one table for each domain into the new folder ``target`` and read them back."""
    out = None
    for domain, events in tables.items():
        events.write.parquet(f"{target}/{domain}")
        written = spark.read.schema(events.schema).parquet(f"{target}/{domain}").select(F.lit(domain).alias("domain"), "*")
        out = written if out is None else out.unionByName(written)
    return out


FEEDS = {"visits": "sch_set_id", "charges": "chg_id", "diagnoses": "tpg_id"}


def deliver_feeds(store: MartStore, warehouse: MartStore, run_id: int) -> DataFrame:
    """Write the feed rows of a run that belong to a visit into the research
    warehouse, one table for each feed, and count them by encounter.

    Charges and diagnoses under a fallback key stay behind. Delivering a run again
    replaces its rows."""
    keys = store.read("visits", upto=run_id).select("encounter_key").distinct()
    with warehouse.at_once():
        for mart in FEEDS:
            warehouse.write_run(mart, store.delta(mart, run_id).join(keys, "encounter_key", "left_semi"), run_id)
    items = None
    for mart, column in FEEDS.items():
        part = warehouse.delta(mart, run_id).select("encounter_key", F.lit(mart).alias("feed"), F.col(column).alias("item"))
        items = part if items is None else items.unionByName(part)
    known = store.read("visits", before=run_id).select("encounter_key", F.lit(True).alias("known")).distinct()
    return (items.distinct().groupBy("encounter_key")
            .agg(*[F.count_if(F.col("feed") == mart).alias("visit_sets" if mart == "visits" else mart) for mart in FEEDS])
            .join(known, "encounter_key", "left").withColumn("known", F.coalesce("known", F.lit(False))))


# ---------------------------------------------------------------- queries

def _stored_events(spark: SparkSession, source_dir: str, mart_root: str | None, rules: MartRules) -> dict[str, DataFrame]:
    store = MartStore(spark, mart_root or new_work_dir(spark, "marts"))
    if mart_root is None:
        load_all(Sources(spark, source_dir), store, 1, DEFAULT_RUN_TS, rules)
    return clinical_events(store, read_source(spark, source_dir, "facility", FACILITY), read_source(spark, source_dir, "obs_def", LABELS))


def omop_event_export(spark: SparkSession, source_dir: str, mart_root: str | None = None, target: str | None = None,
                      rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Export the events of the marts under ``mart_root`` into the new folder
    ``target``. Without a mart folder, the marts are loaded first."""
    return _export(spark, _stored_events(spark, source_dir, mart_root, rules), target or new_work_dir(spark, "events"))


def research_feed_delivery(spark: SparkSession, source_dir: str, mart_root: str | None = None, target: str | None = None,
                           run_id: int = 2, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Deliver a run's new visits, charges and diagnoses to the research warehouse
    under ``target``. Without a mart folder, two runs are loaded first, the second
    over the sources after the next extract."""
    store = MartStore(spark, mart_root or new_work_dir(spark, "marts"))
    if mart_root is None:
        load_two_runs(Sources(spark, source_dir), read_next_extract(spark, source_dir), store, run_id, rules)
    return deliver_feeds(store, MartStore(spark, target or new_work_dir(spark, "research")), run_id)


def deidentified_research_export(spark: SparkSession, source_dir: str, mart_root: str | None = None, target: str | None = None,
                                 secret: bytes | None = None, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Export the same events without identity. The secret may also come from the
    variable RESEARCH_SECRET; without either, every run draws its own, and its
    tokens match no other export's."""
    secret = secret or os.environ.get("RESEARCH_SECRET", "").encode() or os.urandom(32)
    events = _stored_events(spark, source_dir, mart_root, rules)
    return _export(spark, {domain: without_identity(rows, secret) for domain, rows in events.items()},
                   target or new_work_dir(spark, "research"))


# ---------------------------------------------------------------- reference SQL

def _events_sql(domain: str, mart: str, joins: str = "", **columns: str) -> str:
    columns = {"encounter_key": "m.encounter_key", "person_id": "m.pat_id", **columns}
    chosen = ", ".join(f"CAST({columns.get(name, 'NULL')} AS {kind}) AS {name}" for name, kind in EVENT_TYPES.items())
    return f"SELECT DISTINCT '{domain}' AS domain, {chosen} FROM {mart} m {joins} WHERE m.encounter_key IN (SELECT encounter_key FROM v)"


OMOP_EVENT_EXPORT_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}), c AS ({CHARGES_LOAD_SQL}), d AS ({DIAGNOSES_LOAD_SQL}), a AS ({DRUGS_WATERMARK_LOAD_SQL})
{_events_sql("visit", "v", event_date="m.appt_date")}
UNION ALL
{_events_sql("condition", "d", event_date="m.appt_date", source_id="m.tpg_id", source_code="m.diag_code")}
UNION ALL
{_events_sql("procedure", "c", "LEFT JOIN facility f ON f.fac_id = m.rend_fac_id", event_date="m.appt_date", source_id="m.chg_id",
             source_code="m.cpt_code", quantity="m.days_units", provider_id="m.chg_provider_id", care_site="f.fac_name")}
UNION ALL
{_events_sql("drug", "a", "LEFT JOIN obs_def u ON u.obd_id = m.adm_units_id LEFT JOIN obs_def r ON r.obd_id = m.adm_route_id",
             event_date="m.adm_date", source_id="m.rxa_set_id", source_code="m.rxnorm_code", quantity="m.adm_amount",
             provider_id="m.ordering_provider_id", unit="u.label", route="r.label")}
"""
