"""Results do not depend on how the inputs are partitioned or ordered."""

from __future__ import annotations

from compare import assert_same_bag, rows_of_spark
from conftest import sf_dir
from martforge.plans.charges import build_charges
from martforge.plans.codes import CodeClasses, build_codes
from martforge.plans.drugs import build_drugs
from martforge.plans.patients import build_patients
from martforge.plans.visits import build_visits
from martforge.sources.tables import Sources


class Shuffled:
    """The same tables, split into a different number of partitions in random order."""

    def __init__(self, src: Sources, partitions: int):
        self.src, self.partitions = src, partitions

    def __getattr__(self, name):
        from pyspark.sql import functions as F
        return self.src[name].repartition(self.partitions).orderBy(F.rand(7))


def _loads(src):
    patients = build_patients(src.patient, src.ident)
    codes = build_codes(CodeClasses(src.cpt, src.proc_dim, src.schedule, src.obs_req, src.clinical_orders))
    visits = build_visits(src.schedule, src.cpt, patients, codes, None)
    charges = build_charges(src.charge, src.schedule, src.topog, patients, codes, visits, None)
    drugs = build_drugs(src.pharm_adm, src.drug, src.clinical_orders, src.drug_code_map, codes, visits, None)
    return visits, charges, drugs


def test_partitioning_and_order_do_not_matter(spark):
    plain = Sources(spark, sf_dir("odd"))
    for got, want, label in zip(_loads(Shuffled(plain, 5)), _loads(plain), ["visits", "charges", "drugs"]):
        assert_same_bag(rows_of_spark(got), rows_of_spark(want), label)
